"""Jobs over the labelled sentiment corpus: balance, sampling, splits,
cleaning, vocabulary, and training and evaluating sentiment models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.hashing import with_row_key
from chirpflow.operators import models, sampling
from chirpflow.operators.cleaner import TextCleaner
from chirpflow.operators.common import ordered_index
from chirpflow.operators.evaluation import roc_auc
from chirpflow.operators.sentiment import with_margin, with_message_tokens
from chirpflow.operators.vocabulary import feature_vocabulary as build_vocabulary
from chirpflow.session import new_run_dir
from chirpflow.sources.files import read_labelled_csv, write_labelled_csv
from chirpflow.sources.tables import LABELLED_SCHEMA, read_table, table_path


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    """The labelled corpus under its declared six-column schema."""
    return spark.read.schema(LABELLED_SCHEMA).parquet(table_path(base, "labelled_tweets"))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return _labelled(spark, base).groupBy("polarity").agg(F.count(F.lit(1)).alias("n"))


def label_index(spark: SparkSession, base: str) -> DataFrame:
    """Polarity values numbered by falling frequency (ties by their text)."""
    counts = (_labelled(spark, base).where(F.col("polarity").isNotNull())
              .groupBy("polarity").agg(F.count(F.lit(1)).alias("n")))
    return ordered_index(counts, [F.desc("n"), F.col("polarity").cast("string")]).select(
        "polarity", "n", F.col("idx").cast("int"))


def split_labelled_rows(spark: SparkSession, base: str) -> DataFrame:
    """60/20/20 split by a per-row hash draw; each part written as a table."""
    keyed = with_row_key(_labelled(spark, base))
    parts = sampling.split_parts(keyed, "_row_key").drop("_row_key")
    run = new_run_dir(spark, "labelled_split")
    parts.write.partitionBy("part").parquet(run)
    return spark.read.parquet(run).groupBy("part").agg(F.count(F.lit(1)).alias("n"))


def sample_labelled_rows(spark: SparkSession, base: str, p: float = 0.4) -> DataFrame:
    """Bernoulli sample (p = 0.4), written as UTF-8 CSV; class balance."""
    keyed = with_row_key(_labelled(spark, base))
    sample = sampling.bernoulli_sample(keyed, "_row_key", p).drop("_row_key")
    path = new_run_dir(spark, "labelled_sample")
    write_labelled_csv(sample, path, "UTF-8")
    back = read_labelled_csv(spark, path, encoding="UTF-8")
    return back.groupBy("polarity").agg(F.count(F.lit(1)).alias("n"))


def clean_text_column(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned text of every labelled row via the saveable cleaner stage."""
    stage = TextCleaner(inputCol="text", outputCol="cleaned")
    path = new_run_dir(spark, "text_cleaner")
    stage.save(path)
    reloaded = TextCleaner.load(path)
    return reloaded.transform(_labelled(spark, base)).select("id", "polarity", "cleaned")


def label_noise_report(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned texts that occur with more than one polarity in the corpus:
    cleaned, rows, and the distinct polarities (ascending). Such rows pull
    a classifier both ways and are candidates for relabelling."""
    cleaned = TextCleaner(inputCol="text", outputCol="cleaned").transform(_labelled(spark, base))
    groups = (cleaned.where(F.col("cleaned").isNotNull() & F.col("polarity").isNotNull())
              .groupBy("cleaned").agg(F.count(F.lit(1)).alias("rows"),
                                      F.array_sort(F.collect_set("polarity")).alias("polarities")))
    return groups.where(F.size("polarities") > 1)


def feature_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return build_vocabulary(read_table(spark, base, "word_list"))


def shipped_model_quality(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and exact ROC area of the shipped term-weight model."""
    rows = (_labelled(spark, base).where(F.col("polarity").isNotNull() & F.col("text").isNotNull())
            .withColumn("label", F.when(F.col("polarity") == 0, 0).otherwise(1))
            .withColumn("_row", F.monotonically_increasing_id()))
    toks = with_message_tokens(rows, "text", read_table(spark, base, "word_list"), ["_row"])
    scored = with_margin(toks, "tokens", read_table(spark, base, "term_weights"), ["_row"]).select(
        "label", "margin", "prediction").persist()
    # Accuracy and class counts from one aggregate; the exact area from the
    # distributed evaluator. The result is one row of scalars.
    stats = scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                       F.count_if(F.col("label") == 1).alias("pos")).first()
    auc = roc_auc(scored, "margin", "label", (stats["pos"], stats["rows"] - stats["pos"]))
    scored.unpersist()
    return spark.createDataFrame([(stats["rows"], stats["accuracy"], auc)],
                                 "rows long, accuracy double, auc double")


def _training_rows(spark: SparkSession, base: str) -> DataFrame:
    keyed = with_row_key(_labelled(spark, base))
    keyed = keyed.where(F.col("polarity").isNotNull() & F.col("text").isNotNull())
    return sampling.split_parts(keyed, "_row_key")


def train_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count-vector logistic model over the feature vocabulary, stored as
    a (term, idx, weight) table with intercept 0, then reloaded; the
    reloaded table scores the training rows (see ``score_with_table``)."""
    vocab = build_vocabulary(read_table(spark, base, "word_list")).checkpoint()
    rows = (_labelled(spark, base).withColumn("label", models.binary_label())
            .withColumn("_row", F.monotonically_increasing_id()))
    toks = with_message_tokens(rows, "text", vocab, ["_row"])
    table = models.train_count_model(toks, vocab)
    path = new_run_dir(spark, "count_model")
    table.write.parquet(path)
    return spark.read.parquet(path)


def score_with_table(spark: SparkSession, base: str, model: DataFrame) -> DataFrame:
    """(label, margin, prediction) of every labelled row under a stored
    (term, idx, weight) model with intercept 0."""
    rows = (_labelled(spark, base).withColumn("label", models.binary_label())
            .withColumn("_row", F.monotonically_increasing_id()))
    toks = with_message_tokens(rows, "text", model.select("term"), ["_row"])
    return with_margin(toks, "tokens", model.select("term", "weight"), ["_row"]).select(
        "label", "margin", "prediction")


def _train(spark: SparkSession, base: str, classifier: str) -> DataFrame:
    rows = _training_rows(spark, base).checkpoint()
    _, report = models.fit_and_report(rows, classifier, new_run_dir(spark, f"{classifier}_model"))
    return report


def train_tfidf_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return _train(spark, base, "logistic")


def train_sentiment_forest(spark: SparkSession, base: str) -> DataFrame:
    return _train(spark, base, "forest")


def train_sentiment_bayes(spark: SparkSession, base: str) -> DataFrame:
    return _train(spark, base, "bayes")


# ---------------------------------------------------------------- expected-result SQL
def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _stop_list_sql() -> str:
    from chirpflow.operators.vocabulary import stop_words
    return _sql_list(stop_words())


_MASKED = ("replace(regexp_replace(regexp_replace(text, '@[a-zA-Z0-9_]*', "
           "'pseudotwitterreplacement', 'g'), 'http(s)?://[a-zA-Z0-9./\\-]*', "
           "'linkwebsitereplacement', 'g'), 'RT', 'retweetreplacement')")
_TOKENS = r"coalesce(regexp_extract_all(lower(" + _MASKED + r"), '[\p{L}\p{N}_]+'), [])"

CLASS_BALANCE_SQL = """
SELECT polarity, count(*)::BIGINT AS n FROM labelled_tweets GROUP BY polarity
"""

LABEL_INDEX_SQL = """
WITH c AS (SELECT polarity, count(*)::BIGINT AS n FROM labelled_tweets WHERE polarity IS NOT NULL GROUP BY polarity)
SELECT polarity, n, (row_number() OVER (ORDER BY n DESC, polarity::VARCHAR) - 1)::INTEGER AS idx FROM c
"""

CLEAN_TEXT_COLUMN_SQL = f"""
WITH s AS (SELECT {_stop_list_sql()} AS stops),
m AS (SELECT id, polarity, text,
             regexp_replace(regexp_replace(replace(text, 'RT:', 'retweetreplacement'),
               'http(s)?://[a-zA-Z0-9./\\-]*', 'linkwebsitereplacement', 'g'),
               '@[a-zA-Z0-9_]*', 'pseudotwitterreplacement', 'g') AS masked
      FROM labelled_tweets),
k AS (SELECT m.*, list_filter(coalesce(regexp_extract_all(lower(masked), '[\\p{{L}}\\p{{N}}_]+'), []),
                              lambda t: NOT list_contains(s.stops, t)) AS kept FROM m, s)
SELECT id, polarity,
       CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_filter(
         list_transform(kept, lambda t: regexp_replace(t, '^(.{{3,}})(ing|ed|ly)$', '\\1')),
         lambda t: NOT list_contains(s.stops, t)), ' ') END AS cleaned
FROM k, s
"""

FEATURE_VOCABULARY_SQL = f"""
WITH t AS (SELECT term FROM word_list
           UNION SELECT unnest(['pseudotwitterreplacement', 'linkwebsitereplacement', 'retweetreplacement'])),
v AS (SELECT term FROM t WHERE NOT list_contains({_stop_list_sql()}, term))
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS idx FROM v
"""

SHIPPED_MODEL_QUALITY_SQL = f"""
WITH vocab AS (SELECT list(DISTINCT term) AS terms FROM word_list),
m AS (SELECT row_number() OVER () AS rid, CASE WHEN polarity = 0 THEN 0 ELSE 1 END AS label,
             list_filter({_TOKENS}, lambda x: list_contains(vocab.terms, x)) AS tokens
      FROM labelled_tweets, vocab WHERE polarity IS NOT NULL AND text IS NOT NULL),
ex AS (SELECT rid, unnest(tokens) AS term FROM m),
sc AS (SELECT rid, sum(coalesce(w.weight, 0)) AS s FROM ex LEFT JOIN term_weights w USING (term) GROUP BY rid),
scored AS (SELECT m.label, coalesce(sc.s, 0.0) AS margin FROM m LEFT JOIN sc USING (rid)),
g AS (SELECT margin, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM scored GROUP BY margin),
c AS (SELECT *, coalesce(sum(n) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT sum(p + n)::BIGINT AS rows,
       sum(CASE WHEN margin > 0 THEN p ELSE n END) / sum(p + n) AS accuracy,
       sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) AS auc
FROM c
"""

LABEL_NOISE_REPORT_SQL = f"""
WITH c AS ({CLEAN_TEXT_COLUMN_SQL})
SELECT cleaned, count(*)::BIGINT AS rows, list_sort(list(DISTINCT polarity)) AS polarities
FROM c WHERE cleaned IS NOT NULL AND polarity IS NOT NULL
GROUP BY cleaned HAVING count(DISTINCT polarity) > 1
"""
