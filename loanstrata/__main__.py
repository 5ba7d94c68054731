"""CLI entry point for ``python -m loanstrata`` and spark-submit."""

from loanstrata.cli import main

if __name__ == "__main__":
    main()
