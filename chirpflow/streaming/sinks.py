"""Replay-safe sinks for ``foreachBatch``.

Every micro-batch has a folder of its own, which a replay of the batch
writes again. Counts are stored as they come, by day, and added up on
reading, so nothing is ever rewritten and late rows cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.dates import utc_date


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing any
    earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).partitionBy(*by).save(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` as one table with ``batch_id``; empty
    before the first batch."""
    if not exists(spark, root):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.schema(f"{schema}, batch_id int").parquet(root)


def write_counts(counts: DataFrame, root: str, batch_id: int) -> None:
    """Store one batch's counts by window (``window_start``), by UTC day."""
    write_batch(counts.withColumn("day", utc_date("window_start")), root, batch_id, by=("day",))


def read_counts(spark: SparkSession, root: str, keys: str, counts: list[str]) -> DataFrame:
    """The counts of all batches added up for each of ``keys`` (with types)."""
    rows = read_batches(spark, root, ", ".join([keys, *[f"{c} bigint" for c in counts], "day date"]))
    names = [key.split()[0] for key in keys.split(", ")]
    return rows.groupBy(*names).agg(*[F.sum(c).alias(c) for c in counts])
