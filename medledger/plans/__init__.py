"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``: the folder
holding the input tables as ``<table>.parquet``.  Jobs that persist results
write below the session's shared folder (see ``medledger.session``) and return
the rows as read back from what they wrote.

Most jobs have a DuckDB query beside them (``<job>.sql``) that states
the same result over the same tables; ``expected_sql`` loads it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """DuckDB SQL that computes job ``name`` over views named after the input tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_expected_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
