"""Hard negatives: rows of another label that score nearly as high as a positive.

Rows lie in blocks, each with an inverted multi-index: both halves of the
vectors have a codebook, and a pair of codewords is a cell. No row of a cell
scores above the sum of what its two halves allow, a codeword's own score plus
the query's length times the codeword's radius. A search visits cells by
falling bound with a heap over the two sorted lists of half scores, and stops
once no cell left can change what it was asked for, so results are exact.

Anchors go over all blocks twice: for their positives, then for the score
windows that these open.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chirpflow.session import new_run_dir

BLOCK_ROWS = 8192
#: Anchors that one task searches for at a time.
ANCHORS_AT_ONCE = 512
#: Rows of a block, spread over it, that its codebooks are fitted on.
CODEBOOK_ROWS = 2048


def _codebook(points: np.ndarray, size: int, rounds: int = 8) -> np.ndarray:
    """Codewords by k-means on evenly spread rows."""
    sample = points[np.linspace(0, len(points) - 1, min(len(points), CODEBOOK_ROWS)).astype(int)]
    words = sample[np.linspace(0, len(sample) - 1, min(len(sample), size)).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(sample, words)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, sample)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def _nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words ** 2).sum(axis=1) - 2 * points @ words.T, axis=1)


class MultiIndex:
    """Whole-numbered vectors of one block in cells of two half codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, units: np.ndarray, codewords: int = 16):
        half = units.shape[1] // 2
        self.halves = (slice(0, half), slice(half, None))
        self.words, self.radii, codes = [], [], []
        for part in self.halves:
            points = units[:, part]
            words = _codebook(points, codewords)
            code = _nearest(points, words)
            radii = np.zeros(len(words))
            np.maximum.at(radii, code, np.linalg.norm(points - words[code], axis=1))
            self.words.append(words)
            self.radii.append(radii)
            codes.append(code)
        cell = codes[0] * len(self.words[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.units = ids[order], labels[order], units[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(self.words[0]) * len(self.words[1]) + 1))

    def by_bound(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, end row) of the cells by falling bound."""
        bounds = [w @ query[part] + np.linalg.norm(query[part]) * r
                  for part, w, r in zip(self.halves, self.words, self.radii)]
        orders = [np.argsort(-b) for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, orders))
        left, right = (o.tolist() for o in orders)
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = left[i] * len(right) + right[j]
            yield -bound, self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def search(self, query: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]],
               most: int, but: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the first ``most`` rows of each window (lowest and
        highest score), by falling score and then by id. Rows have the label
        or, unless ``same``, another one; row ``but`` is left out."""
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        lowest, highest = min(w[0] for w in windows), max(w[1] for w in windows)
        slack = 1 + 1e-9 * np.abs(query).sum() * np.abs(self.units).max(initial=0)  # of rounding in the bounds
        waiting: list[tuple[int, int]] = []
        rows, enough = 0, 256

        def take() -> None:
            nonlocal ids, scores
            at = np.concatenate([np.arange(a, b) for a, b in waiting])
            score = self.units[at] @ query
            fits = ((self.labels[at] == label) == same) & (score >= lowest) & (score <= highest)
            if but is not None:
                fits &= self.ids[at] != but
            ids, scores = np.concatenate([ids, self.ids[at[fits]]]), np.concatenate([scores, score[fits]])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]

        def certain(bound: float) -> bool:
            for low, high in windows:
                start = np.searchsorted(-scores, -high)
                last = start + most - 1
                if bound >= low and not (last < len(scores) and scores[last] >= low and scores[last] > bound):
                    return False
            return True

        for bound, start, end in self.by_bound(query):
            if rows >= enough:  # look at many cells at a time, more of them the longer it takes
                take()
                waiting, rows, enough = [], 0, 2 * enough
                if certain(bound + slack):
                    break
            if end > start:
                waiting.append((start, end))
                rows += end - start
        if waiting:
            take()
        out = []
        for low, high in windows:
            start, end = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, side="right")
            out.append((ids[start:end][:most], scores[start:end][:most]))
        return out


def _whole_numbers(vectors: DataFrame, label: Column) -> DataFrame:
    """(vec_id, label, units) of the rows that take part, one for each vec_id."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), label.cast("bigint").alias("label"),
                           F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("v") > 0)))
    units = rows.select("vec_id", "label", F.transform("v", lambda x: F.floor(256 * x).cast("double")).alias("units"))
    return units.groupBy("vec_id").agg(F.min(F.struct("label", "units")).alias("r")).select("vec_id", "r.*")


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Rows (vec_id, label, units, positives) dealt over groups of about ``most``
    vectors of one width, each group one row of arrays."""
    rows = rows.withColumn("width", F.size("units"))
    groups = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("groups"))
    dealt = rows.join(groups, "width").withColumn("place", F.pmod(F.xxhash64("vec_id"), F.col("groups")).cast("int"))
    members = F.collect_list(F.struct("vec_id", "label", "units", "positives"))
    return dealt.groupBy("width", "place").agg(members.alias("m")).select(
        "width", "place", F.col("m.vec_id").alias("ids"), F.col("m.label").alias("labels"),
        F.flatten("m.units").alias("units"), F.col("m.positives").alias("positives"))


def _pairs(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every group of anchors beside every block of its width."""
    spark = blocks.sparkSession
    last = blocks.groupBy("width").agg(F.max("place").alias("last"))
    groups = (anchors.join(last, "width").withColumn("block", F.explode(F.sequence(F.lit(0), "last")))
              .select("width", "block", F.struct("place", "ids", "labels", "units", "positives").alias("anchors")))
    pairs = groups.join(blocks.select("width", F.col("place").alias("block"), "ids", "labels", "units"), ["width", "block"])
    # few pairs for each task, as a batch of them is held at once
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), groups.count() // 8)
    return pairs.repartition(tasks, "width", "block", "anchors.place")


def _searched(pairs: DataFrame, windows, same: bool, most: int) -> DataFrame:
    """What each anchor finds in each block: (anchor_id, positive_id,
    positive_score, found_id, score), for every window that ``windows`` lists
    for an anchor's positives as (id, score, lowest, highest)."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, labels, units, group in zip(frame["ids"], frame["labels"], frame["units"], frame["anchors"]):
                index = MultiIndex(ids, labels, units.reshape(len(ids), -1))
                queries = np.asarray(group["units"]).reshape(len(group["ids"]), -1)
                rows = []
                for anchor, label, query, positives in zip(group["ids"], group["labels"], queries, group["positives"]):
                    wanted = windows(positives)
                    found = index.search(query, label, same, [w[2:] for w in wanted], most, anchor) if wanted else []
                    rows += [(anchor, w[0], w[1], i, int(s)) for w, f in zip(wanted, found) for i, s in zip(*f)]
                yield pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return pairs.mapInPandas(search, "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint")


def _first(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest-scoring rows for each anchor and positive, with their rank."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor: Column, label: Column | None = None, positives: int = 5,
                   negatives: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows of ``vectors`` (vec_id, embedding, label)
    for which ``anchor``, a condition on vec_id, holds.

    Components x count as floor(256 x), and a score is the inner product. An
    anchor's positives are the ``positives`` highest-scoring other rows of its
    label. Each gets the first ``negatives`` rows of other labels that score at
    least ``percent`` percent of its own score and no more than it; below a
    score of 0 there are none. Ties go to the smaller vec_id.

    Rows without an id, a label or a vector, and vectors that are empty or
    hold null or non-finite components, take no part. Vectors of different
    lengths are never compared. Of rows that repeat a vec_id, the one with the
    smallest label, then vector, counts. Scores are exact below 2 ** 53.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "negatives")
    _whole_numbers(vectors, F.col("label") if label is None else label).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    none = F.array().cast("array<struct<score: bigint, found_id: bigint>>")
    _packed(rows.withColumn("positives", none), block_rows).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    anchors = rows.where(anchor)
    everything = _searched(_pairs(_packed(anchors.withColumn("positives", none), ANCHORS_AT_ONCE), blocks),
                           lambda _: [(0, 0, -math.inf, math.inf)], True, positives)
    _first(everything, positives).write.parquet(f"{path}/positives")
    chosen = (spark.read.parquet(f"{path}/positives").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("score", "found_id")).alias("positives")))

    def below(found) -> list[tuple[int, int, int, int]]:
        return [(p["found_id"], p["score"], -(-percent * p["score"] // 100), p["score"]) for p in found if p["score"] >= 0]

    found = _searched(_pairs(_packed(anchors.join(chosen, "vec_id"), ANCHORS_AT_ONCE), blocks), below, False, negatives)
    return _first(found, negatives).select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                                           "positive_score", F.col("score").alias("negative_score"))
