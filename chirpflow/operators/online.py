"""A logistic model over known words that learns from one batch after another.

The model is a table (term, weight, precision). ``precision`` says how much
the rows seen so far have settled a weight; moving it costs in proportion. So
each row is used in one update only, and the model still reflects all of them.

Within a batch every task fits its own rows from the same start, and the
results are averaged, each weight by how much the task's rows settle it. Tasks
only hold the terms of their rows, so a vocabulary may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.text import message_tokens
from chirpflow.operators.models import binary_label

MODEL_SCHEMA = "term string, weight double, precision double"


def new_model(vocabulary: DataFrame, precision: float = 1.0) -> DataFrame:
    """Weight 0 for every term of ``vocabulary`` (term)."""
    return vocabulary.select("term", F.lit(0.0).alias("weight"), F.lit(precision).alias("precision"))


def fit(start: np.ndarray, precision: np.ndarray, row: np.ndarray, term: np.ndarray, n: np.ndarray, label: np.ndarray,
        passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights that fit the rows and stay near ``start``, and their precision.

    ``n`` counts a term in a row. All weights move at once, by steps that can't
    overshoot: a weight's curvature is at most a quarter of its counts times
    the words of the rows they are in.
    """
    size = np.bincount(row, n, len(label))
    step = np.bincount(term, n * size[row], len(start)) / 4 + precision
    weight, ahead, pace = start, start, 1.0
    for _ in range(passes):
        chance = 1 / (1 + np.exp(-np.bincount(row, n * ahead[term], len(label))))
        pull = np.bincount(term, n * (label - chance)[row], len(start)) - precision * (ahead - start)
        before, weight = weight, ahead + pull / step
        next_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        ahead, pace = weight + (pace - 1) / next_pace * (weight - before), next_pace
    return weight, precision + np.bincount(term, n ** 2 * (chance * (1 - chance))[row], len(start))


def learn(model: DataFrame, rows: DataFrame) -> DataFrame:
    """The model after ``rows`` (polarity, text). Messages without a known word
    change nothing."""
    known = (rows.select(binary_label().alias("label"), F.monotonically_increasing_id().alias("row"), "text")
             .select("label", "row", F.explode(message_tokens("text")).alias("term"))
             .join(model, "term").groupBy("row", "label").agg(F.collect_list(F.struct("term", "weight", "precision")).alias("terms"))
             .select("label", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"),
                     F.col("terms.precision").alias("precisions")))

    def update(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first: dict[str, tuple[float, float]] = {}
        now: dict[str, tuple[float, float]] = {}
        for frame in frames:
            if frame.empty:
                continue
            names, term = np.unique(np.concatenate(frame["terms"].to_list()).astype(str), return_inverse=True)
            given = dict(zip(np.concatenate(frame["terms"].to_list()),
                             zip(np.concatenate(frame["weights"].to_list()), np.concatenate(frame["precisions"].to_list()))))
            first = given | first
            start, precision = np.array([now.get(t, given[t]) for t in names]).T
            row = np.repeat(np.arange(len(frame)), frame["terms"].map(len))
            fitted = fit(start, precision, row, term, np.ones(len(term)), frame["label"].to_numpy())
            now.update(zip(names, zip(*fitted)))
        yield pd.DataFrame([(t, p * w - first[t][1] * first[t][0], p - first[t][1]) for t, (w, p) in now.items()],
                           columns=["term", "moved", "settled"])

    updates = (known.mapInPandas(update, "term string, moved double, settled double")
               .groupBy("term").agg(F.sum("moved").alias("moved"), F.sum("settled").alias("settled")))
    precision = F.col("precision") + F.coalesce("settled", F.lit(0.0))
    weight = (F.col("precision") * F.col("weight") + F.coalesce("moved", F.lit(0.0))) / precision
    return model.join(updates, "term", "left").select("term", weight.alias("weight"), precision.alias("precision"))
