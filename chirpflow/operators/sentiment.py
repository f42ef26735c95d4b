"""Token filtering and linear sentiment scoring.

Two execution shapes, chosen by checking the lookup table's size:

* small word lists and models with few distinct weight values (the usual
  case for shipped, quantized models) are inlined into the expression as
  hash-set tests per token, so scoring needs no shuffle at all;
* larger ones take the exact join path: explode tokens, join the table,
  regroup by the message key (map-side partial aggregation keeps the
  shuffle to one row per message and partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.text import keep_terms, message_tokens
from chirpflow.operators.common import broadcast_if_small, collect_if_small, row_count_at_most

# Largest word list tested per token as an inline hash set.
INLINE_TERMS_MAX = 100_000
# Most distinct weight values for which a model is scored by hash-set tests
# (one set per value); models with more take the exact join path.
INLINE_WEIGHT_VALUES_MAX = 64


def with_known_tokens(df: DataFrame, tokens: Column | str, vocabulary: DataFrame,
                      keys: Sequence[str], out: str = "tokens") -> DataFrame:
    """Add ``out``: the tokens found in ``vocabulary.term`` (exact), in order
    and with repeats. ``keys`` must identify a row of ``df``."""
    tok = F.col(tokens) if isinstance(tokens, str) else tokens
    terms = vocabulary.select("term").distinct()
    small = collect_if_small(terms, INLINE_TERMS_MAX)
    if small is not None:
        return df.withColumn(out, keep_terms(tok, [r.term for r in small]))
    exploded = (df.select(*keys, F.posexplode(tok).alias("_pos", "term"))
                .join(terms, "term", "left_semi"))
    regrouped = exploded.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "term"))).alias("_kept"))
    return (df.join(regrouped, list(keys), "left")
            .withColumn(out, F.coalesce(F.transform("_kept", lambda s: s["term"]),
                                        F.array().cast("array<string>")))
            .drop("_kept"))


def with_message_tokens(df: DataFrame, text: str, vocabulary: DataFrame,
                        keys: Sequence[str], out: str = "tokens") -> DataFrame:
    """Mask entities, tokenize and keep vocabulary words (in order)."""
    return with_known_tokens(df, message_tokens(text), vocabulary, keys, out)


def _terms_by_weight(weights: DataFrame) -> list | None:
    """The terms under each distinct weight, or None if terms or weights are
    too many to test inline."""
    if row_count_at_most(weights, INLINE_TERMS_MAX) is None:
        return None
    return collect_if_small(weights.groupBy("weight").agg(F.collect_set("term").alias("terms")), INLINE_WEIGHT_VALUES_MAX)


def _weight_lookup(groups: list):
    """t -> weight of token t, as a CASE over one hash set per weight value
    (largest sets first), 0 for terms outside the model."""
    def weight_of(t):
        expr = None
        for r in groups:
            cond = t.isin(sorted(r.terms))
            expr = F.when(cond, F.lit(float(r.weight))) if expr is None else \
                expr.when(cond, F.lit(float(r.weight)))
        return expr.otherwise(F.lit(0.0))
    return weight_of


def with_margin(df: DataFrame, tokens: str, weights: DataFrame, keys: Sequence[str],
                intercept: float = 0.0, out: str = "margin") -> DataFrame:
    """Add ``out`` = intercept + sum of term weights over ``tokens``
    (absent terms weigh 0) and ``prediction`` = 1 if it is > 0, else 0.

    Spark looks keys up in a literal map by linear scan, so the model is
    not inlined as a map. When the model has few distinct weight values
    (quantized or shipped models), its terms are grouped by value and each
    token's weight is a CASE over one hash set (``INSET``) per value, summed
    in one pass over the tokens: no shuffle, no Python. Models with many
    distinct weights take the exact join path.
    """
    w = weights.select("term", F.col("weight").cast("double").alias("weight"))
    by_value = _terms_by_weight(w)
    if by_value is not None:
        groups = [r for r in sorted(by_value, key=lambda r: -len(r.terms)) if r.weight != 0.0]
        if groups:
            weight_of = _weight_lookup(groups)
            margin = F.aggregate(F.col(tokens), F.lit(float(intercept)),
                                 lambda acc, t: acc + weight_of(t))
        else:
            margin = F.lit(float(intercept))
        scored = df.withColumn(out, margin)
    else:
        contrib = (df.select(*keys, F.explode(tokens).alias("term"))
                   .join(broadcast_if_small(w), "term")
                   .groupBy(*keys).agg(F.sum("weight").alias("_sum")))
        scored = (df.join(contrib, list(keys), "left")
                  .withColumn(out, F.lit(float(intercept)) + F.coalesce("_sum", F.lit(0.0)))
                  .drop("_sum"))
    return scored.withColumn("prediction", (F.col(out) > 0).cast("int"))


class MessageScorer:
    """Token filter and linear model resolved once, applied to many frames.

    Streaming jobs score every micro-batch; building the scorer when the
    stream starts keeps the word list and weights from being re-read and
    re-collected on each trigger. Large tables keep the exact join path.
    """

    def __init__(self, vocabulary: DataFrame, weights: DataFrame, intercept: float = 0.0):
        terms = collect_if_small(vocabulary.select("term").distinct(), INLINE_TERMS_MAX)
        self._terms = None if terms is None else [r.term for r in terms]
        self._vocabulary = vocabulary
        w = weights.select("term", F.col("weight").cast("double").alias("weight"))
        groups = _terms_by_weight(w)
        self._groups = None if groups is None else [
            r for r in sorted(groups, key=lambda r: -len(r.terms)) if r.weight != 0.0]
        self._weights = w
        self._intercept = float(intercept)

    def tokens(self, df: DataFrame, text: str, keys: Sequence[str], out: str = "tokens") -> DataFrame:
        if self._terms is not None:
            return df.withColumn(out, keep_terms(message_tokens(text), self._terms))
        return with_message_tokens(df, text, self._vocabulary, keys, out)

    def score(self, df: DataFrame, tokens: str, keys: Sequence[str], out: str = "margin") -> DataFrame:
        if self._groups is not None:
            margin = F.lit(self._intercept)
            if self._groups:
                weight_of = _weight_lookup(self._groups)
                margin = F.aggregate(F.col(tokens), F.lit(self._intercept),
                                     lambda acc, t: acc + weight_of(t))
            return df.withColumn(out, margin).withColumn("prediction", (F.col(out) > 0).cast("int"))
        return with_margin(df, tokens, self._weights, keys, self._intercept, out)
