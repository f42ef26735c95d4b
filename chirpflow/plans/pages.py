"""Jobs over stored web pages: table rows, chart codes, quote values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.dates import utc_date
from chirpflow.operators import pages
from chirpflow.plans.messages import scored_times
from chirpflow.session import new_run_dir
from chirpflow.sources.files import csv_line, write_lines
from chirpflow.sources.tables import read_table


def html_word_tables(spark: SparkSession, base: str, table_index: int = 1) -> DataFrame:
    """Rows of table ``table_index`` of every page, also written as
    UTF-8 ``;``-delimited lines."""
    rows = pages.html_table_rows(read_table(spark, base, "web_pages"), table_index)
    path = new_run_dir(spark, "word_tables")
    rows.write.parquet(path)
    out = spark.read.parquet(path)
    write_lines(out.select(csv_line(F.col("cells")).alias("line")), f"{path}-delimited")
    return out


def html_symbol_codes(spark: SparkSession, base: str) -> DataFrame:
    """Symbol codes of the chart pages, also written one per line."""
    codes = pages.html_symbol_codes(read_table(spark, base, "web_pages"))
    path = new_run_dir(spark, "symbol_codes")
    codes.write.parquet(path)
    out = spark.read.parquet(path)
    write_lines(out.select("code"), f"{path}-lines")
    return out


def quote_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return pages.element_values(read_table(spark, base, "web_pages"))


def _priced(pages_table: DataFrame) -> DataFrame:
    """Pages whose quote is a plain number (thousands commas allowed)."""
    quotes = pages.element_values(pages_table)
    digits = F.replace(F.regexp_replace("value", r"(?U)^\s+|\s+\z", ""), F.lit(","), F.lit(""))
    return (quotes.withColumn("digits", digits).where(F.col("digits").rlike(r"^[0-9]+(\.[0-9]+)?\z"))
            .select("page_id", "url", "fetched_at", F.col("digits").cast("double").alias("price")))


def quote_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each polled price with its change, and the negative and positive
    messages sent since the previous poll of the same URL."""
    return pages.with_mood(_priced(read_table(spark, base, "web_pages")), scored_times(spark, base))


def daily_quote_bars(spark: SparkSession, base: str) -> DataFrame:
    """Opening, highest, lowest and closing price per URL and UTC day, from
    all stored pages whose quote is a plain number (thousands commas allowed)."""
    priced = _priced(read_table(spark, base, "web_pages")).select(
        "url", utc_date("fetched_at").alias("day"), "price", F.struct("fetched_at", "page_id").alias("at"))
    return priced.groupBy("url", "day").agg(
        F.min_by("price", "at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "at").alias("close"), F.count(F.lit(1)).alias("quotes"))
