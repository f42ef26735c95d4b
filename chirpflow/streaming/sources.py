"""Streaming sources of raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.sources.tables import PAYLOAD_SCHEMA


def payload_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Payload rows, or others of ``schema``, from Parquet files arriving
    under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def payload_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Payload rows from a Kafka topic (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select("partition", "offset", F.col("timestamp").alias("sent_at"),
                      F.col("value").cast("string").alias("value"))
