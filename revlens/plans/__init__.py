"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``. Beside the query modules sit ``.sql`` files: DuckDB
statements over the same tables that state what a query returns, used by
the test-suite to check the Spark plans.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def check_sql(name: str) -> str:
    """The DuckDB check statement stored beside the queries as ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def check_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
