"""Repeatable Bernoulli sampling and train/validation/test splits.

Draws come from a hash of each row's key and a salt (see
``functions.hashing``), not from Spark's partition-dependent generator, so
reruns keep the same rows on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.hashing import uniform

SAMPLE_SALT = "42"
SPLIT_SALT = "42:split"


def bernoulli_sample(df: DataFrame, key: str, p: float, salt: str = SAMPLE_SALT) -> DataFrame:
    return df.where(uniform(F.col(key), salt) < F.lit(p))


def split_parts(df: DataFrame, key: str, weights: tuple[float, float, float] = (0.6, 0.2, 0.2),
                names: tuple[str, str, str] = ("train", "validation", "test"),
                salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``part``: each row goes to exactly one part by its own draw."""
    total = float(sum(weights))
    u = uniform(F.col(key), salt)
    c1 = weights[0] / total
    c2 = (weights[0] + weights[1]) / total
    return df.withColumn("part", F.when(u < c1, names[0]).when(u < c2, names[1]).otherwise(names[2]))
