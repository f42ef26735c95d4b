"""Model quality: exact ROC area from scores and labels."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roc_auc(scored: DataFrame, score: str, label: str,
            class_counts: tuple[int, int] | None = None) -> float | None:
    """Exact area under the ROC curve, ties counting half.

    Spark ML's evaluator with ``numBins=0`` groups rows by distinct score,
    sorts the groups with a range-partitioned sort and integrates the curve
    over every threshold, so no single task holds all scores. None when
    one class is missing. ``class_counts`` (positives, negatives), when
    already known, saves a counting pass.
    """
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    if class_counts is None:
        c = rows.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") != 1)).first()
        class_counts = (c[0], c[1])
    if not class_counts[0] or not class_counts[1]:
        return None
    labelled = rows.withColumn("y", (F.col("y") == 1).cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(labelled))
