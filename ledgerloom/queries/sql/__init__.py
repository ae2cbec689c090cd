"""DuckDB SQL reference implementations of the queries, used to compute expected results in tests.

The statements are deliberately naive, using global windows, full expansion and recursion, so that
they stay independent of the Spark implementations. `<query>.sql` may select from the input tables,
other queries and the relations in `shared/`, and may call the single-argument macros in `cells/`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_PATHS = {
    path.stem: path
    for path in [*_SQL_DIR.glob("*.sql"), *_SQL_DIR.glob("shared/*.sql")]
}


def has_sql(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{query_name}.sql").exists()


def duckdb_sql(relation: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(relation).items()
    )
    for path in _SQL_DIR.glob("cells/*.sql"):
        macro_sql = path.read_text(encoding="utf-8").strip()
        ctes = re.sub(
            rf"\b{path.stem}\(([^()]+)\)",
            lambda match: macro_sql.replace(":cell", match[1]),
            ctes,
        )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {relation}"


def _resolve_dependencies(relation: str) -> dict[str, str]:
    relation_sql = _SQL_PATHS[relation].read_text(encoding="utf-8")
    deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", relation_sql)
        if name in _SQL_PATHS and name != relation
    ]
    return {
        **{
            name: sql
            for dep in deps
            for name, sql in _resolve_dependencies(dep).items()
        },
        relation: relation_sql,
    }
