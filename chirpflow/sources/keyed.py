"""A table of rows by key, where writing a key again replaces its row.

Every write adds its rows beside the earlier ones, with the time of writing,
and readers take the latest row of each key. Nothing stored is touched, so
a failed write leaves the table as it was and a repeated one changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def put_rows(df: DataFrame, table: str) -> None:
    """Write the rows of ``df``, whose keys are unique, to the table in folder ``table``."""
    df.write.parquet(f"{table.rstrip('/')}/written_at={time.time_ns()}")


def read_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest row of each key."""
    rows = spark.read.parquet(table)
    values = [c for c in rows.columns if c not in (*keys, "written_at")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "written_at").alias("_r"))
    return latest.select(*keys, "_r.*")
