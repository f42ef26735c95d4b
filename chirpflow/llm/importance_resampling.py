"""Draw the documents that look most like a target set, by importance resampling.

Texts become runs of words hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus,
and a document weighs the sum of its gains. Gumbel noise on top turns the
highest scores into a sample drawn without replacement by weight.

Words come from the bytes of a text: a 256-byte table lower-cases A-Z and
turns all other ASCII characters but digits into blanks, and a run's checksum
continues the one of the run that is a word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import text_struct
from chirpflow.operators.common import ordered_index
from chirpflow.session import new_run_dir

BUCKETS = 10_000
#: Lower-cases A-Z, keeps digits and everything beyond ASCII, blanks the rest.
BYTE_TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(BYTE_TABLE).split()


def run_buckets(words: list[bytes], longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """The bucket of every run of 1 to ``longest`` words, repeats included:
    the checksum of its words joined by single blanks."""
    sums = [crc32(word) for word in words]
    out = [s % buckets for s in sums]
    for n in range(1, longest):
        sums = [crc32(word, crc32(b" ", s)) for s, word in zip(sums, words[n:])]
        out += [s % buckets for s in sums]
    return out


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """How many runs of all ``texts`` (text) fall into each bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(run_buckets(split_words(text), longest, buckets))
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    found = texts.select("text").where("text is not null").mapInPandas(count, "bucket bigint, n bigint")
    counts = [0] * buckets
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus."""
    n, s, t = len(corpus), float(sum(corpus)), float(sum(target))
    return [math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus, target)]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: str = "2024") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``
    (doc_id, text); ``target`` has a column text.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    are drawn, those of the highest scores, and ranked from 1; the others have
    no rank. Ties go to the smaller doc_id. Null and empty texts have no
    features and weigh 0. Rows with a null doc_id all get the same noise and
    come first among equals; repeated rows count each. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(text: str) -> tuple[int, int, int]:
        words = split_words(text)
        runs = run_buckets(words, longest, buckets)
        return len(words), len(runs), sum([gains[b] for b in runs])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296.0)))
    path = new_run_dir(docs.sparkSession, "resampling")
    (docs.select("doc_id", text_struct(weigh, "n_words bigint, n_features bigint, weight bigint").alias("w"))
     .select("doc_id", "w.*").withColumn("score", F.col("weight") + noise)
     .withColumn("too_short", F.col("n_words") < least_words).write.parquet(path))
    scored = docs.sparkSession.read.parquet(path)
    drawn = percent * scored.where("not too_short").count() // 100
    # numbered over many tasks, whatever the size: the drawn share grows with the corpus
    ordered = ordered_index(scored, [F.col("too_short"), F.col("score").desc(), F.col("doc_id")], "place", 1, single_task_max=0)
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
