"""Logs of puts and deletes by key: the table they lead to, and its history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.common import running_before


def _counted(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Changes with a key and a known action."""
    known = F.col("action").isin("put", "delete")
    for key in keys:
        known &= F.col(key).isNotNull()
    return changes.where(known)


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` after ``changes`` (action, changed_at, change_id and the
    table's columns): the last change of each key decides, a put inserts or
    replaces the row, a delete removes it. Other actions are left out."""
    order = F.struct("changed_at", "change_id")
    others = [c for c in changes.columns if c not in keys]
    latest = (_counted(changes, keys).groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_c"))
              .select(*keys, "_c.*"))
    kept = table.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.where("action = 'put'").select(*table.columns))


def history(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Every version of each row of ``table`` with the time it held.

    (``key``, valid_from, valid_to, other columns): a version starts with a
    put, or with no known time for the rows of ``table`` itself, and ends with
    the next change of its key. Of changes at the same time the one with the
    highest change_id counts.
    """
    values = [c for c in table.columns if c != key]
    last = (_counted(changes, [key]).groupBy(key, "changed_at")
            .agg(F.max_by(F.struct("action", *values), "change_id").alias("_c")).select(key, "changed_at", "_c.*"))
    start = table.where(F.col(key).isNotNull()).withColumns(
        {"changed_at": F.lit(None).cast("timestamp"), "action": F.lit("put")})
    # going back in time, the earliest change passed is the one that follows
    line = running_before(last.unionByName(start), [key], [F.col("changed_at").desc_nulls_last()], "changed_at", "valid_to", "min")
    return line.where("action = 'put'").select(key, F.col("changed_at").alias("valid_from"), "valid_to", *values)


def as_of(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The rows that held at ``time``, from their ``history``."""
    at = F.lit(time)
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
