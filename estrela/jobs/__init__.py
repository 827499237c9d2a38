"""Jobs: one function per warehouse table, report or check.

Every job takes ``(spark, folder)``, where ``folder`` holds the raw extracts
as Parquet tables, and returns a DataFrame.  Where a job's result can be stated
in plain SQL, the statement sits beside the job as ``<job name>.sql`` (DuckDB
dialect, the extracts registered as views under their table names); the test
suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
