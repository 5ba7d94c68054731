"""CLI entry point for the corpus queries: ``python -m loanstrata.llm <query> <data folder> [--save PATH]``."""

from loanstrata.catalog import get_module_jobs
from loanstrata.cli import run_command
from loanstrata.llm import queries

if __name__ == "__main__":
    run_command(get_module_jobs(queries))
