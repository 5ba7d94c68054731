"""PySpark medallion pipeline and credit analytics for a consumer lender."""

__version__ = "0.1.0"
