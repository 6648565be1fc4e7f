"""Reference implementations of the exact corpus queries in plain DuckDB SQL, independent of the Spark algorithms."""

from pathlib import Path


def statement(name: str) -> str:
    """Read the SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
