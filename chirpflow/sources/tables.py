"""Read the app and message tables by name from a base folder.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers return
lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Nested shape of an archived message: author struct and mention entities.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("user_mentions", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
        ]))),
    ])),
])

# Raw topic records: one message value per (partition, offset).
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Topic records with the time each arrived at the topic.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Labelled sentiment corpus, headerless six-column CSV.
LABELLED_SCHEMA = T.StructType([
    T.StructField("polarity", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_messages(spark: SparkSession, base: str, name: str = "tweets") -> DataFrame:
    """Read the message archive under its declared nested schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, name))


def read_payloads(spark: SparkSession, base: str, name: str = "tweet_payloads") -> DataFrame:
    return spark.read.schema(PAYLOAD_SCHEMA).parquet(table_path(base, name))
