"""Language tagging from character-trigram profiles.

Profiles are learned with Spark from posts whose language is known
(after Cavnar and Trenkle, 1994, scored as multinomial naive Bayes):
log P(trigram | language) with add-one smoothing. A post's score for a
language is the sum over its trigrams; the best language wins. Profiles
hold one row per (trigram, language), bounded by the alphabet rather than
the data volume, and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.common import broadcast_if_small

LANGUAGES = ("en", "es", "fr", "de")


def trigrams(text: str = "body"):
    """Overlapping character trigrams of the lower-cased, space-padded text."""
    padded = F.concat(F.lit(" "), F.lower(F.col(text)), F.lit(" "))
    n = F.length(padded) - 2
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                      lambda i: F.substring(padded, i, 3))).otherwise(
        F.array().cast("array<string>"))


def train_profiles(known: DataFrame, text: str = "body", label: str = "language") -> tuple[DataFrame, DataFrame]:
    """(trigram, language, logp) and per-language (language, prior, unseen)."""
    grams = known.select(label, F.explode(trigrams(text)).alias("trigram"))
    counts = grams.groupBy("trigram", label).agg(F.count(F.lit(1)).alias("c")).checkpoint()
    vocab = counts.select("trigram").distinct().count()
    totals = counts.groupBy(label).agg(F.sum("c").alias("total"))
    docs = known.groupBy(label).agg(F.count(F.lit(1)).alias("docs"))
    n_docs = known.count()
    per_lang = (totals.join(docs, label)
                .select(label, F.log(F.col("docs") / F.lit(float(n_docs))).alias("prior"),
                        F.log(F.lit(1.0) / (F.col("total") + F.lit(float(vocab)))).alias("unseen"),
                        "total"))
    profile = (counts.join(F.broadcast(per_lang.select(label, "total")), label)
               .select("trigram", label,
                       F.log((F.col("c") + 1.0) / (F.col("total") + F.lit(float(vocab)))).alias("logp")))
    return profile, per_lang.drop("total")


def tag(posts: DataFrame, profile: DataFrame, per_lang: DataFrame, key: str = "id",
        text: str = "body", label: str = "language") -> DataFrame:
    """(key, language): best-scoring language per post, '' when the post
    has no trigram seen in training."""
    grams = posts.select(key, F.explode(trigrams(text)).alias("trigram"))
    n_grams = grams.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hits = (grams.join(broadcast_if_small(profile), "trigram")
            .groupBy(key, label).agg(F.sum("logp").alias("s"), F.count(F.lit(1)).alias("found")))
    scored = (hits.join(F.broadcast(per_lang), label).join(n_grams, key)
              .withColumn("score", F.col("s") + (F.col("n") - F.col("found")) * F.col("unseen")
                          + F.col("prior")))
    best = scored.groupBy(key).agg(F.max_by(label, F.struct("score", label)).alias(label))
    return (posts.select(key).join(best, key, "left")
            .select(key, F.coalesce(F.col(label), F.lit("")).alias(label)))
