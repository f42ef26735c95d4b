"""Jobs over the message topic.

Streaming jobs run here over the payload table as a file stream with an
``availableNow`` trigger (everything present, then stop), writing into a
fresh folder under the shared checkpoint folder, and return their output
read back as a table. In production the same start functions run on a
Kafka source with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.payloads import mention_ids, with_decoded
from chirpflow.operators.vocabulary import feature_vocabulary, stop_words
from chirpflow.session import new_run_dir
from chirpflow.sources.tables import DELIVERY_SCHEMA, LABELLED_SCHEMA, read_payloads, read_table
from chirpflow.streaming import jobs
from chirpflow.streaming.sources import payload_files

CAPTURE_SUBJECTS = ("love",)
CAPTURE_LIMIT = 10_000


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return payload_files(spark, f"{base.rstrip('/')}/tweet_payloads*.parquet")


def _run(start, spark: SparkSession, name: str, *args, **kwargs) -> str:
    run = new_run_dir(spark, name)
    query = start(*args, out=f"{run}/out", checkpoint=f"{run}/checkpoint", **kwargs)
    query.awaitTermination()
    return f"{run}/out"


def decode_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every payload with its validity flag and main message fields."""
    rows = with_decoded(read_payloads(spark, base))
    return rows.select("partition", "offset", "ok", F.col("msg.id").alias("id"),
                       F.col("msg.text").alias("text"), F.col("msg.lang").alias("lang"),
                       F.col("msg.user.id").alias("user_id"),
                       F.when(F.col("ok"), F.size(mention_ids())).alias("mention_count"))


def dedupe_payloads(spark: SparkSession, base: str) -> DataFrame:
    """First delivery of each message id, with its number of copies, kept up
    to date by a stream that remembers every id."""
    out = _run(jobs.start_dedupe, spark, "dedupe_payloads", _stream(spark, base))
    return jobs.read_dedupe(spark, out)


def stream_dedupe_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Each message id once, as the de-duplicating stream hands it on."""
    out = _run(jobs.start_dedupe, spark, "stream_dedupe_payloads", _stream(spark, base))
    return jobs.read_new_ids(spark, out)


def _deliveries(spark: SparkSession, base: str) -> DataFrame:
    return payload_files(spark, f"{base.rstrip('/')}/topic_deliveries*.parquet", schema=DELIVERY_SCHEMA)


def stream_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """How many payloads arrive late and by how much, per hour of sending."""
    out = _run(jobs.start_arrivals, spark, "stream_late_rows", _deliveries(spark, base))
    return jobs.read_late_rows(spark, out)


def trending_words(spark: SparkSession, base: str) -> DataFrame:
    """The words most used in the day after every full hour."""
    out = _run(jobs.start_trending_words, spark, "trending_words", _deliveries(spark, base))
    return jobs.read_trending_words(spark, out)


def stream_train_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Term weights learned batch by batch from the labelled messages."""
    labelled = payload_files(spark, f"{base.rstrip('/')}/labelled_tweets*.parquet", schema=LABELLED_SCHEMA)
    vocabulary = feature_vocabulary(read_table(spark, base, "word_list"))
    out = _run(jobs.start_training, spark, "stream_train_sentiment", labelled, vocabulary)
    return jobs.read_model(spark, out, vocabulary).select("term", "weight")


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_word_count, spark, "stream_word_count", _stream(spark, base))
    return jobs.read_word_count(spark, out)


def stream_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_sentiment_counts, spark, "stream_sentiment_counts", _stream(spark, base),
               read_table(spark, base, "word_list"), read_table(spark, base, "term_weights"))
    return jobs.read_sentiment_counts(spark, out)


def stream_score_messages(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_score_messages, spark, "stream_score_messages", _stream(spark, base),
               read_table(spark, base, "word_list"), read_table(spark, base, "term_weights"))
    return jobs.read_score_messages(spark, out)


def stream_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_mention_counts, spark, "stream_mention_counts", _stream(spark, base))
    return jobs.read_mention_counts(spark, out)


def stream_active_authors(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_active_authors, spark, "stream_active_authors", _stream(spark, base))
    return jobs.read_active_authors(spark, out)


def ingest_payload_stream(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_ingest, spark, "ingest_payload_stream", _stream(spark, base))
    return spark.read.parquet(f"{out}/messages").drop("batch_id")


def republish_english_messages(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_republish, spark, "republish_english_messages", _stream(spark, base))
    return spark.read.parquet(out)


def stream_preview(spark: SparkSession, base: str) -> DataFrame:
    out = _run(jobs.start_preview, spark, "stream_preview", _stream(spark, base))
    return spark.read.parquet(out)


def stream_capture(spark: SparkSession, base: str) -> DataFrame:
    """The first messages mentioning a tracked subject, archived as JSON
    Lines; the stream stops once the limit is reached."""
    run = new_run_dir(spark, "stream_capture")
    out = f"{run}/out"
    jobs.capture_until_full(_stream(spark, base), list(CAPTURE_SUBJECTS), CAPTURE_LIMIT, out,
                            f"{run}/checkpoint")
    return jobs.read_capture(spark, out).select("partition", "offset", "id", "screen_name", "text",
                                                "created_at")


# ---------------------------------------------------------------- expected-result SQL
_OK = ("coalesce(CASE WHEN json_valid(value) THEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' "
       "ELSE false END, false)")
_DECODED = f"""
d AS (SELECT "partition", "offset", sent_at, value, {_OK} AS ok FROM tweet_payloads),
j AS (SELECT *, CASE WHEN ok THEN json_transform(value, '{{"id": "BIGINT", "created_at": "VARCHAR",
        "text": "VARCHAR", "lang": "VARCHAR", "user": {{"id": "BIGINT", "screen_name": "VARCHAR"}},
        "entities": {{"user_mentions": [{{"id": "BIGINT"}}]}}}}') END AS m FROM d)"""
_EN = "ok AND m.lang = 'en' AND m.text IS NOT NULL AND m.text <> ''"
_MASKED = ("replace(regexp_replace(regexp_replace(m.text, '@[a-zA-Z0-9_]*', "
           "'pseudotwitterreplacement', 'g'), 'http(s)?://[a-zA-Z0-9./\\-]*', "
           "'linkwebsitereplacement', 'g'), 'RT', 'retweetreplacement')")
_SCORED = f"""
vocab AS (SELECT list(DISTINCT term) AS terms FROM word_list),
t AS (SELECT j.*, list_filter(coalesce(regexp_extract_all(lower({_MASKED}), '[\\p{{L}}\\p{{N}}_]+'), []),
                              lambda x: list_contains(vocab.terms, x)) AS tokens
      FROM j, vocab WHERE {_EN}),
ex AS (SELECT "partition", "offset", unnest(tokens) AS term FROM t),
sc AS (SELECT "partition", "offset", sum(coalesce(w.weight, 0)) AS s
       FROM ex LEFT JOIN term_weights w USING (term) GROUP BY 1, 2),
scored AS (SELECT t.*, CASE WHEN coalesce(sc.s, 0) > 0 THEN 1 ELSE 0 END AS prediction
           FROM t LEFT JOIN sc USING ("partition", "offset"))"""

DECODE_PAYLOADS_SQL = f"""
WITH {_DECODED}
SELECT "partition", "offset", ok, m.id, m.text, m.lang, m.user.id AS user_id,
       CASE WHEN ok THEN coalesce(len(m.entities.user_mentions), 0)::INTEGER END AS mention_count
FROM j
"""

DEDUPE_PAYLOADS_SQL = f"""
WITH {_DECODED}
SELECT m.id, arg_min("partition", ("partition", "offset")) AS "partition",
       arg_min("offset", ("partition", "offset")) AS "offset",
       arg_min(sent_at, ("partition", "offset")) AS sent_at, count(*)::BIGINT AS copies
FROM j WHERE ok AND m.id IS NOT NULL GROUP BY m.id
"""

STREAM_WORD_COUNT_SQL = f"""
WITH {_DECODED},
w AS (SELECT time_bucket(INTERVAL 1 SECOND, sent_at) AS window_start,
             unnest(regexp_extract_all(lower(m.text), '[\\p{{L}}\\p{{N}}_]+')) AS word
      FROM j WHERE {_EN})
SELECT window_start, word, count(*)::BIGINT AS n FROM w GROUP BY 1, 2
"""

STREAM_SENTIMENT_COUNTS_SQL = f"""
WITH {_DECODED}, {_SCORED}
SELECT time_bucket(INTERVAL 10 SECOND, sent_at) AS window_start,
       strftime(timezone('UTC', time_bucket(INTERVAL 10 SECOND, sent_at)), '%Y-%m-%d %H:%M:%S') AS row_key,
       count(*) FILTER (WHERE prediction = 0)::BIGINT AS neg,
       count(*) FILTER (WHERE prediction = 1)::BIGINT AS pos
FROM scored GROUP BY 1, 2
"""

STREAM_SCORE_MESSAGES_SQL = f"""
WITH {_DECODED}, {_SCORED}
SELECT "partition", "offset", m.id, prediction, prediction::VARCHAR || ' - ' || m.text AS line FROM scored
"""

STREAM_MENTION_COUNTS_SQL = f"""
WITH {_DECODED},
u AS (SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
             unnest(list_transform(m.entities.user_mentions, lambda x: x.id)) AS user_id
      FROM j WHERE ok)
SELECT window_start, user_id, count(*)::BIGINT AS n FROM u WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

INGEST_PAYLOAD_STREAM_SQL = f"""
WITH {_DECODED}
SELECT "partition", "offset", sent_at, m.id, m.created_at, m.text, m.lang, m.user.id AS user_id,
       m.user.screen_name AS screen_name,
       coalesce(list_transform(m.entities.user_mentions, lambda x: x.id), []) AS mention_ids
FROM j WHERE ok
"""

STREAM_CAPTURE_SQL = f"""
WITH {_DECODED},
h AS (SELECT * FROM j
      WHERE ok AND list_contains(regexp_extract_all(lower(m.text), '[\\p{{L}}\\p{{N}}_]+'), 'love'))
SELECT "partition", "offset", m.id, m.user.screen_name AS screen_name, m.text, m.created_at
FROM h ORDER BY sent_at, "partition", "offset" LIMIT 10000
"""

STREAM_LATE_ROWS_SQL = """
WITH a AS (SELECT received_at, max(max(sent_at)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM topic_deliveries GROUP BY received_at),
l AS (SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS window_start,
             greatest(coalesce(epoch_us(latest) - epoch_us(sent_at), 0), 0) AS late FROM topic_deliveries JOIN a USING (received_at))
SELECT window_start, count(*) AS payloads, count(*) FILTER (WHERE late > 0) AS late, max(late) // 1000 AS max_late_ms
FROM l GROUP BY window_start
"""

# Counts of all words of each day; the job reports the most used ones.
DAILY_WORDS_SQL = f"""
WITH {_DECODED.replace("tweet_payloads", "topic_deliveries")},
w AS (SELECT time_bucket(INTERVAL 1 HOUR, sent_at) AS hour, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(
             m.text, '@[a-zA-Z0-9_]*', '', 'g'), 'http(s)?://[a-zA-Z0-9./\\-]*', '', 'g')), '[\\p{{L}}\\p{{N}}_]+')) AS word FROM j WHERE {_EN}),
days AS (SELECT hour - h * INTERVAL 1 HOUR AS window_start, word FROM w, range(24) AS r(h))
SELECT window_start, word, count(*) AS n FROM days
WHERE word <> 'rt' AND word NOT IN ({", ".join("'" + w.replace("'", "''") + "'" for w in stop_words())}) GROUP BY ALL
"""
