"""Naive DuckDB SQL reference implementations of some corpus queries, used to check results in tests."""

from pathlib import Path


def corpus_sql(name: str) -> str:
    """Read the reference query over the corpus tables from `<name>.sql`."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
