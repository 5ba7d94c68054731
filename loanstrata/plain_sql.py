"""Reference SQL for the reports, in DuckDB's dialect, over views named after the raw tables.

Each query lives in a ``.sql`` file next to the Spark code and defines the report's expected output as
simply as possible, without optimizing for scale. The tests compare the two. A first line such as
``-- uses: loan_facts, installment_facts`` declares dependencies on other queries that are read as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))
}


def plain_sql(name: str) -> str:
    """Build a self-contained query with all its dependencies included as common table expressions."""
    sql_by_name: dict[str, str] = {}

    def load_query(query_name: str) -> None:
        if query_name not in sql_by_name:
            sql = STATEMENT_FILES[query_name].read_text(encoding="utf-8")
            uses_match = re.match(r"-- uses: (.*)", sql)
            for dependency in uses_match.group(1).split(", ") if uses_match else ():
                load_query(dependency)
            sql_by_name[query_name] = sql

    load_query(name)
    ctes = ",\n".join(
        f"{query_name} AS (\n{sql})" for query_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
