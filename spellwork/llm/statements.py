"""Reference SQL for the corpus queries that can be expressed in plain SQL."""

from pathlib import Path


def read_sql_file(name: str) -> str:
    """Read the DuckDB statement from ``<name>.sql`` in this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
