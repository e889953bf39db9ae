"""Reference queries in DuckDB SQL for validating the results of the Spark jobs.

The queries live in ``sql`` directories next to the code and favor readability over scalability. A query can
reference input tables and other queries by name. The macro ``<<name: argument>>`` expands to the expression
in ``name.sql``, with the argument substituted for ``$cell``.
"""

import re
from pathlib import Path

_INNERMOST_EXPRESSION = re.compile(r"<<(\w+): ((?:(?!<<|>>).)*)>>", re.DOTALL)
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_COMMENT = re.compile(r"^--.*\n", re.MULTILINE)


def list_sql_files() -> dict[str, Path]:
    """Return the package's SQL file paths, keyed by file stem."""
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def build_sql_query(name: str) -> str:
    """Build a self-contained statement for the named query, including its dependencies as CTEs."""
    sql_files = list_sql_files()
    ctes: dict[str, str] = {}

    def read_sql(file_stem: str) -> str:
        return _COMMENT.sub(
            "", sql_files[file_stem].read_text(encoding="utf-8")
        ).strip()

    def add_cte(cte_name: str) -> None:
        sql = read_sql(cte_name)
        while _INNERMOST_EXPRESSION.search(sql):
            sql = _INNERMOST_EXPRESSION.sub(
                lambda match: read_sql(match[1]).replace("$cell", f"({match[2]})"), sql
            )
        for table in _TABLE_NAME.findall(sql):
            if table in sql_files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
