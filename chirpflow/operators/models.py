"""Sentiment model training on the labelled corpus.

* ``train_count_model``: logistic regression on raw counts over a fixed
  vocabulary, stored as a (term, idx, weight) table.
* ``fit_tfidf``: whitespace tokens, stop-word removal, hashed counts,
  IDF, label indexing and a classifier as one saveable ``Pipeline``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import (IDF, CountVectorizerModel, HashingTF, StopWordsRemover,
                                StringIndexer, Tokenizer, VarianceThresholdSelector)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.common import collect_bounded
from chirpflow.operators.evaluation import roc_auc
from chirpflow.operators.vocabulary import stop_words

HASH_BUCKETS = 1 << 16
MIN_DOC_FREQ = 100
# Bytes of binned features that one task of a forest's training holds.
FOREST_TASK_BYTES = 1 << 28


def binary_label(polarity: str = "polarity"):
    """0 stays 0; anything else, null included, is 1."""
    return F.when(F.col(polarity) == 0, F.lit(0.0)).otherwise(F.lit(1.0))


def train_count_model(rows: DataFrame, vocabulary: DataFrame, tokens: str = "tokens",
                      label: str = "label", reg: float = 0.01, max_iter: int = 100) -> DataFrame:
    """(term, idx, weight) of a no-intercept ridge logistic regression on
    term counts. The vocabulary (term, idx) is model-sized and is shipped
    to the tasks inside the count vectorizer."""
    terms = [r.term for r in collect_bounded(vocabulary.orderBy("idx").select("term"))]
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                            elasticNetParam=0.0, fitIntercept=False, standardization=False,
                            maxIter=max_iter)
    model = lr.fit(counts.transform(rows))
    weights = model.coefficients.toArray().tolist()
    spark = rows.sparkSession
    table = spark.createDataFrame([(t, i, float(w)) for i, (t, w) in enumerate(zip(terms, weights))],
                                  "term string, idx int, weight double")
    return table


def spread_for_forest(rows: DataFrame, width: int, task_bytes: int = FOREST_TASK_BYTES) -> DataFrame:
    """``rows`` in enough partitions for training a forest on ``width`` features.

    Trees keep a 4-byte bin of every feature of every row, zeros included, so a
    partition of short texts becomes many times larger there."""
    parts = -(-rows.count() * width * 4 // task_bytes)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def fit_tfidf(rows: DataFrame, classifier: str = "logistic", min_doc_freq: int = MIN_DOC_FREQ,
              seed: int = 42) -> PipelineModel:
    """Fit on the train part of ``rows``: text -> lower-cased whitespace
    tokens -> stop words removed -> hashed counts -> IDF -> classifier.

    Labels are indexed by frequency over all parts, so a label that the
    train part lacks can still be scored.
    """
    train = rows.where(F.col("part") == "train")
    features = Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="_words"),
        StopWordsRemover(inputCol="_words", outputCol="_kept", stopWords=stop_words()),
        HashingTF(inputCol="_kept", outputCol="_tf", numFeatures=HASH_BUCKETS),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=min_doc_freq)]).fit(train)
    stages = [*features.stages, StringIndexer(inputCol="polarity", outputCol="label",
                                              stringOrderType="frequencyDesc").fit(rows)]
    chosen = "features"
    if classifier != "bayes" and max(features.stages[-1].docFreq) >= min_doc_freq:
        # Buckets that the IDF's minimum document frequency sets to zero carry
        # no weight; without them every gradient and bin table is far smaller.
        # In a corpus where that is all of them, they stay.
        chosen = "_selected"
        stages.append(VarianceThresholdSelector(featuresCol="features", outputCol=chosen, varianceThreshold=0.0))
    if classifier == "logistic":
        stages.append(LogisticRegression(featuresCol=chosen, labelCol="label", maxIter=100))
    elif classifier == "forest":
        train = spread_for_forest(train, sum(n >= min_doc_freq for n in features.stages[-1].docFreq) or HASH_BUCKETS)
        stages.append(RandomForestClassifier(featuresCol=chosen, labelCol="label", numTrees=50, maxDepth=8, seed=seed))
    elif classifier == "bayes":
        stages.append(NaiveBayes(featuresCol=chosen, labelCol="label", modelType="multinomial"))
    else:
        raise ValueError(f"unknown classifier {classifier!r}")
    return Pipeline(stages=stages).fit(train)


def split_quality(scored: DataFrame, part: str = "part") -> DataFrame:
    """(split, rows, accuracy, auc) from scored rows of each part.

    The area uses the probability of label index 1 against the index
    being 1."""
    s = scored.select(part, "label", "prediction",
                      vector_to_array("probability")[1].alias("p1")).persist()
    acc = s.groupBy(F.col(part).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.count_if(F.col("label") == 1).alias("pos")).collect()
    rows = [(r.split, r.rows, r.accuracy,
             roc_auc(s.where(F.col(part) == r.split), "p1", "label", (r.pos, r.rows - r.pos)))
            for r in acc]
    s.unpersist()
    return scored.sparkSession.createDataFrame(rows, "split string, rows long, accuracy double, auc double")


def fit_and_report(rows: DataFrame, classifier: str, model_path: str,
                   min_doc_freq: int = MIN_DOC_FREQ) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train part, save the model, reload it, and report every
    part as scored by the reloaded model."""
    model = fit_tfidf(rows, classifier, min_doc_freq)
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    return reloaded, split_quality(reloaded.transform(rows))
