"""Join-order pair: the same customer-order join with the key filter
applied after or before the join. Catalyst pushes the filter into both
scans either way, so the two plans are identical."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.sources.tables import read_table


def _sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, base, "customer").select(F.col("c_custkey").alias("key"), "c_name")
    orders = read_table(spark, base, "orders").select(F.col("o_custkey").alias("key"), "o_orderkey")
    return customers, orders


def join_then_filter(spark: SparkSession, base: str, below: int = 10) -> DataFrame:
    customers, orders = _sides(spark, base)
    return customers.join(orders, "key").where(F.col("key") < below).select("key", "c_name", "o_orderkey")


def filter_then_join(spark: SparkSession, base: str, below: int = 10) -> DataFrame:
    customers, orders = _sides(spark, base)
    return customers.where(F.col("key") < below).join(orders, "key").select("key", "c_name", "o_orderkey")


KEY_RANGE_JOIN_SQL = """
SELECT c.c_custkey AS key, c.c_name, o.o_orderkey
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey
WHERE c.c_custkey < 10
"""
