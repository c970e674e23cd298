"""DuckDB reference queries that define expected job output independently of the Spark code.

Each is a ``.sql`` file next to its job and reads the input tables as views of the same names. A
``-- uses: a, b`` header on the first line makes the queries ``a`` and ``b`` available as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query(name: str) -> str:
    """Build the named query as a self-contained statement with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = sql_files()[query_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_DEPENDENCY_PREFIX):
            for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(query_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
