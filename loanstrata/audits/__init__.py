"""Raw data profiling and data quality checks for the downstream layers."""
