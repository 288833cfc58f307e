"""Ready-made jobs over the standard table layout.

Every job takes a session and the folder holding the raw tables
(``<root>/<table>.parquet``), reads what it needs through the checked
readers, and returns a lazy DataFrame. Parameters default to the values the
daily reports use and can be overridden per call.

Reference SQL for a job, where its result can be stated in SQL, sits in
``plans/sql/<job>.sql`` and reads the raw tables by their names.
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for a job (DuckDB dialect)."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
