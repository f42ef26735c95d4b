"""Size-checked broadcasts, bounded collects and dense indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Largest lookup table shipped to every task as a broadcast or a literal
# hash set. Beyond it jobs take a shuffle join instead.
MAX_BROADCAST_ROWS = 2_000_000
# Largest key set numbered in one ordered task.
MAX_SINGLE_TASK_INDEX_ROWS = 1_000_000


class TooLargeToInline(ValueError):
    """A lookup table exceeded the bound for inlining into expressions."""


def row_count_at_most(df: DataFrame, bound: int) -> int | None:
    """The row count of ``df`` if it is at most ``bound``, else None.

    Stops counting after ``bound + 1`` rows, so a huge input is not
    scanned in full just to learn that it is huge.
    """
    n = df.limit(bound + 1).count()
    return n if n <= bound else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; else leave the
    join to the planner (sort-merge, with adaptive skew splitting)."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df


def collect_if_small(df: DataFrame, max_rows: int) -> list | None:
    """The rows of ``df`` if there are at most ``max_rows``, else None;
    one job either way."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list:
    """Collect a lookup table to the driver only if it is small enough."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeToInline(f"lookup table has more than {max_rows} rows")
    return rows


def dense_index(keys: DataFrame, key: str, index_col: str = "idx",
                single_task_max: int = MAX_SINGLE_TASK_INDEX_ROWS) -> DataFrame:
    """Number the distinct values of ``key`` from 0 in ascending order.

    Small key sets are numbered by one ordered window. Larger ones are
    range-partitioned and sorted, each partition is numbered locally, and
    per-partition offsets (one row per partition) are added; the sorted
    keys are checkpointed first so both passes see the same partitions.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    if row_count_at_most(distinct, single_task_max) is not None:
        return distinct.withColumn(
            index_col, (F.row_number().over(Window.orderBy(key)) - 1).cast("int"))
    ordered = (distinct.repartitionByRange(key).sortWithinPartitions(key)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()))
    ordered = ordered.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    sizes = ordered.groupBy("_pid").count()
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("count").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .select(key, (F.col("_offset") + F.col("_local")).cast("int").alias(index_col)))


def ordered_index(df: DataFrame, order: list, index_col: str = "idx", start: int = 0,
                  single_task_max: int = MAX_SINGLE_TASK_INDEX_ROWS) -> DataFrame:
    """Number rows of ``df`` consecutively from ``start`` by ``order``
    (a list of columns whose values are unique per row).

    Like ``dense_index`` but keeps all columns: one ordered window for a
    checked small input, else range partitioning plus per-partition offsets.
    """
    if row_count_at_most(df, single_task_max) is not None:
        return df.withColumn(
            index_col, (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("long"))
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()))
    ordered = ordered.withColumn(
        "_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)).checkpoint()
    offsets = ordered.groupBy("_pid").count().withColumn(
        "_offset",
        F.coalesce(F.sum("count").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(index_col, (F.col("_offset") + F.col("_local") + start).cast("long"))
            .drop("_pid", "_local", "_offset"))


def row_number_in_groups(df: DataFrame, group: list[str], order: list,
                         out: str = "n", total: str | None = None,
                         single_task_max: int | None = None) -> DataFrame:
    """1-based position of each row within its group by ``order`` (unique
    within a group), without putting a whole group into one task.

    A plain ``row_number`` window sends every row of a group to one task,
    so one account holding a third of the rows would sort a third of the
    data alone. Here rows are range-partitioned on (group, order), which
    splits a hot group across many partitions; each partition reports,
    per group, its row count and first position (a small table), and a
    row's number is the rows of its group in earlier partitions plus its
    place in its own. ``total`` optionally adds the group's size. Inputs
    of at most ``single_task_max`` rows (checked) use a plain window.
    """
    small = MAX_SINGLE_TASK_INDEX_ROWS if single_task_max is None else single_task_max
    if row_count_at_most(df, small) is not None:
        # A checked small input cannot hold a group too big for one task.
        w = Window.partitionBy(*group).orderBy(*order)
        numbered = df.withColumn(out, F.row_number().over(w).cast("long"))
        if total:
            numbered = numbered.withColumn(total, F.count(F.lit(1)).over(Window.partitionBy(*group)))
        return numbered
    keys = [*group, *order]
    ordered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint())
    per_part = ordered.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid")
    per_part = per_part.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    if total:
        per_part = per_part.withColumn(total, F.sum("_cnt").over(Window.partitionBy(*group)))
    cols = ["_pid", *group, "_before", "_first"] + ([total] if total else [])
    joined = ordered.join(per_part.select(*cols), ["_pid", *group])
    return (joined.withColumn(out, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_before", "_first"))


def running_before(df: DataFrame, group: list[str], order: list, value: str, out: str, how: str = "sum") -> DataFrame:
    """Add ``out``: the "sum", "max" or "min" of ``value`` over the rows of the
    same group that come before a row by ``order``; null where there are none.

    Rows are range-partitioned on (group, order), so a hot group, or the only
    one, is spread over many tasks. Each partition passes its total for a
    group on to the later ones, one small row each. ``order`` should be unique
    within a group, or else ties are in any order. Groups are never null.
    """
    total, pick = {"sum": (F.sum, None), "max": (F.max, F.greatest), "min": (F.min, F.least)}[how]
    parts = df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    passed = (parts.groupBy("_pid", *group).agg(total(value).alias("_own"))
              .withColumn("_passed", total("_own").over(earlier)).drop("_own"))
    joined = (pick("_passed", "_inside") if pick
              else F.coalesce(F.col("_passed") + F.col("_inside"), "_passed", "_inside"))
    return (parts.withColumn("_inside", total(value).over(own)).join(passed, ["_pid", *group])
            .withColumn(out, joined).drop("_pid", "_inside", "_passed"))


# Rows per bucket when a group's ordered list is built in two stages.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def ordered_lists(df: DataFrame, group: list[str], order: str, items: str, out: str,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Per group, the concatenation of the ``items`` arrays of its rows in
    ``order`` (a numeric column; equal values keep a stable order by items).

    A group with a third of all rows would be sorted in one task by a
    plain ``collect_list``. Instead rows are first sorted within (group,
    bucket), where buckets are equal-width ranges of ``order`` sized to
    about ``rows_per_bucket`` rows each, so a hot group is spread over many
    tasks; the second stage only concatenates each group's already-sorted
    pieces in bucket order.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    buckets = max(1, min(MAX_BUCKETS, -(-(stats["n"] or 0) // rows_per_bucket)))
    entry = F.struct(F.col(order).alias("o"), F.col(items).alias("v"))
    if buckets == 1 or stats["lo"] is None or stats["lo"] == stats["hi"]:
        return df.groupBy(*group).agg(
            F.flatten(F.transform(F.array_sort(F.collect_list(entry)), lambda s: s["v"])).alias(out))
    # Bounds as doubles: bucket numbers only need to grow with the order
    # value, and a double never overflows at the edge of the key range.
    lo, hi = float(stats["lo"]), float(stats["hi"])
    bucket = F.width_bucket(F.col(order).cast("double"), F.lit(lo), F.lit(hi + max(1.0, abs(hi) * 1e-9)),
                            F.lit(buckets))
    pieces = (df.withColumn("_bucket", bucket).groupBy(*group, "_bucket")
              .agg(F.flatten(F.transform(F.array_sort(F.collect_list(entry)), lambda s: s["v"]))
                   .alias("_piece")))
    return pieces.groupBy(*group).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "_piece"))),
                              lambda s: s["_piece"])).alias(out))
