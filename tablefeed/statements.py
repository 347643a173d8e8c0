"""Reference SQL queries, in DuckDB's dialect, that define each job's expected output.

Each query is stored in the ``sql`` directory of its job's package. They are not written for scale, which
keeps them short enough to read as specifications. The tests compare the Spark jobs against them.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Return the text of ``<package>/sql/<name>.sql``."""
    return (resources.files("tablefeed") / package / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
