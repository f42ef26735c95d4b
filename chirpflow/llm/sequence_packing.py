"""Pack documents into fixed-size training sequences by best fit.

A sequence never holds two pieces of one source or of one cluster of
duplicates. Open sequences are kept in order of the room they have left,
each with a bitmap of its sources and one of its clusters. A piece goes to
the tightest compatible one: the search starts at the first sequence with
enough room and moves on to the next until the bitmaps allow the piece.

Documents are dealt by id into groups of bounded size that are packed
independently, at the price of a few half-empty sequences per group.
Documents larger than a sequence are cut; every part is kept.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
GROUP_ROWS = 8192
_SCHEMA = ("sequence_id bigint, doc_id bigint, piece_start bigint, piece_size bigint, "
           "sequence_start bigint, sequence_size bigint")


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The sequence number of each (size, source, cluster), in their order.

    Sources and clusters are small numbers from 0; -1 conflicts with nothing.
    """
    room: list[tuple[int, int]] = []  # (room left, sequence), ascending
    sources: list[int] = []
    clusters: list[int] = []
    chosen = []
    for size, source, cluster in pieces:
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        for i in range(bisect_left(room, (size, -1)), len(room)):
            left, number = room[i]
            if not sources[number] & source_bit and not clusters[number] & cluster_bit:
                del room[i]
                break
        else:
            left, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[number] |= source_bit
        clusters[number] |= cluster_bit
        insort(room, (left - size, number))
        chosen.append(number)
    return chosen


def _pack_group(key: tuple, frame: pd.DataFrame, capacity: int) -> pd.DataFrame:
    frame = frame.sort_values(["size", "doc_id", "source", "cluster"], ascending=False, kind="stable")
    source, cluster = (pd.factorize(frame[c])[0].tolist() for c in ("source", "cluster"))
    rows, pieces = [], []
    for doc_id, size, s, c in zip(frame["doc_id"], frame["size"].tolist(), source, cluster):
        for start in range(0, max(size, 1), capacity):
            rows.append((doc_id, start, min(capacity, size - start)))
            pieces.append((rows[-1][2], s, c))
    order = sorted(range(len(pieces)), key=lambda i: -pieces[i][0])  # large pieces first
    numbers = best_fit([pieces[i] for i in order], capacity)
    out = pd.DataFrame([rows[i] for i in order], columns=["doc_id", "piece_start", "piece_size"])
    out["sequence_id"] = [(int(key[0]) << 32) + n for n in numbers]
    by_sequence = out.groupby("sequence_id")["piece_size"]
    out["sequence_start"] = by_sequence.cumsum() - out["piece_size"]
    out["sequence_size"] = by_sequence.transform("sum")
    return out[[c.split()[0] for c in _SCHEMA.split(", ")]]


def pack_sequences(docs: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """A packing plan for ``docs`` (doc_id, text, source), one row per piece.

    Sizes are UTF-8 bytes. ``piece_start`` and ``piece_size`` say which part
    of the document goes where: to ``sequence_start`` of ``sequence_id``.
    Texts that differ in case and white space only are one cluster. Null
    and empty texts take no room, a null source conflicts with none.
    """
    rows = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("size"), "source",
        F.xxhash64(F.lower(F.regexp_replace("text", r"\s+", " "))).alias("cluster"))
    rows = rows.withColumn("cluster", F.when(F.col("size") > 0, F.col("cluster")))
    groups = max(1, -(-docs.count() // group_rows))
    # rows that repeat an id are told apart by their place, so that they spread too
    group = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(groups))
    return (rows.withColumn("grp", group).groupBy("grp")
            .applyInPandas(lambda key, frame: _pack_group(key, frame, capacity), _SCHEMA))
