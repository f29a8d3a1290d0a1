"""Reference DuckDB SQL that defines each query's result, independently of the Spark implementation.

There is one file per result, named after it. A file may reference the landing tables and the
other files by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_paths = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }


def names() -> set[str]:
    """Return the names of the results that have a SQL definition."""
    return set(_load_statements())


def build_standalone_query(name: str) -> str:
    """Build a single statement over the landing tables, with all dependencies inlined as CTEs."""
    ordered_ctes: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        statement = _load_statements()[query_name]
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if source in _load_statements() and source not in ordered_ctes:
                add_with_dependencies(source)
        ordered_ctes[query_name] = statement

    add_with_dependencies(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
