"""Streaming jobs over raw payloads, each with a reader for its output.

Start functions take the payload stream, an output folder and a
checkpoint folder, and return the running ``StreamingQuery``. Work that
needs batch-only operators (joins to lookup tables, top-N, upserts) runs
inside ``foreachBatch`` on each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions.dates import row_key, utc_hour
from chirpflow.functions.payloads import mention_ids, with_decoded
from chirpflow.functions.text import LINK_PATTERN, MENTION_PATTERN, words
from chirpflow.operators.common import running_before
from chirpflow.operators.online import MODEL_SCHEMA, learn, new_model
from chirpflow.operators.sentiment import MessageScorer
from chirpflow.operators.vocabulary import stop_words
from chirpflow.streaming import sinks

ENGLISH = "en"
# Binary logarithm of a sketch's buckets: a standard error under 1%.
SKETCH_SIZE = 14
# Words that a frequent-item sketch keeps apart. Its counts are off by less
# than 3.5 parts in this many of all words counted.
SKETCHED_WORDS = 10_000
TRENDING_HOURS = 24


def decoded(payloads: DataFrame) -> DataFrame:
    return with_decoded(payloads)


def english(decoded_rows: DataFrame) -> DataFrame:
    """Valid payloads with lang exactly 'en' and non-empty text."""
    return decoded_rows.where(F.col("ok") & (F.col("msg.lang") == ENGLISH)
                              & F.col("msg.text").isNotNull() & (F.col("msg.text") != ""))


def _start(stream: DataFrame, checkpoint: str, fn, trigger: dict | None) -> StreamingQuery:
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------- word count
def start_word_count(payloads: DataFrame, out: str, checkpoint: str, window: str = "1 second",
                     trigger: dict | None = None) -> StreamingQuery:
    """Per-trigger word counts by window, each trigger in its own folder
    (``out/batch_id=<n>``).

    Each trigger counts only its own rows, so no state is kept and no late
    row is dropped; ``read_word_count`` adds them up.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = english(decoded(df))
        counts = (rows.select(F.window("sent_at", window).start.alias("window_start"),
                              F.explode(words("msg.text")).alias("word"))
                  .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n")))
        sinks.write_counts(counts, out, batch_id)
    return _start(payloads, checkpoint, batch, trigger)


def read_word_count(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_counts(spark, out, "window_start timestamp, word string", ["n"])


# ------------------------------------------------------- sentiment counts
def start_sentiment_counts(payloads: DataFrame, word_list: DataFrame, weights: DataFrame, out: str,
                           checkpoint: str, window: str = "10 seconds",
                           trigger: dict | None = None) -> StreamingQuery:
    """Scored English messages counted per window and trigger; undecodable
    payloads are quarantined."""
    scorer = MessageScorer(word_list, weights)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = decoded(df).persist()
        sinks.write_batch(rows.where(~F.col("ok")).select("partition", "offset", "sent_at", "value"),
                          f"{out}/quarantine", batch_id)
        msgs = english(rows).select("partition", "offset", "sent_at", F.col("msg.text").alias("text"))
        toks = scorer.tokens(msgs, "text", ["partition", "offset"])
        scored = scorer.score(toks, "tokens", ["partition", "offset"])
        counts = (scored.groupBy(F.window("sent_at", window).start.alias("window_start"))
                  .agg(F.count_if(F.col("prediction") == 0).alias("neg"),
                       F.count_if(F.col("prediction") == 1).alias("pos")))
        sinks.write_counts(counts, f"{out}/counts", batch_id)
        rows.unpersist()
    return _start(payloads, checkpoint, batch, trigger)


def read_sentiment_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = sinks.read_counts(spark, f"{out}/counts", "window_start timestamp", ["neg", "pos"])
    return counts.select("window_start", row_key("window_start").alias("row_key"), "neg", "pos")


# --------------------------------------------------------- score messages
def start_score_messages(payloads: DataFrame, word_list: DataFrame, weights: DataFrame, out: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every English message with its class and a '<class> - <text>' line,
    appended per batch."""
    scorer = MessageScorer(word_list, weights)

    def batch(df: DataFrame, batch_id: int) -> None:
        msgs = english(decoded(df)).select("partition", "offset", F.col("msg.id").alias("id"),
                                           F.col("msg.text").alias("text"))
        toks = scorer.tokens(msgs, "text", ["partition", "offset"])
        scored = scorer.score(toks, "tokens", ["partition", "offset"])
        sinks.write_batch(scored.select(
            "partition", "offset", "id", "prediction",
            F.concat_ws(" - ", F.col("prediction").cast("string"), F.col("text")).alias("line")),
            out, batch_id)
    return _start(payloads, checkpoint, batch, trigger)


def read_score_messages(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, out, "partition int, offset bigint, id bigint, prediction int, line string").drop("batch_id")


# --------------------------------------------------------- windowed totals
def start_mention_counts(payloads: DataFrame, out: str, checkpoint: str, window: str = "1 hour",
                         trigger: dict | None = None) -> StreamingQuery:
    """Mentions per mentioned user per window. Each batch adds its own
    counts, so a row counts however late it arrives."""
    def batch(df: DataFrame, batch_id: int) -> None:
        counts = (decoded(df).where("ok")
                  .select(F.window("sent_at", window).start.alias("window_start"), F.explode(mention_ids()).alias("user_id"))
                  .where(F.col("user_id").isNotNull())
                  .groupBy("window_start", "user_id").agg(F.count(F.lit(1)).alias("n")))
        sinks.write_counts(counts, out, batch_id)
    return _start(payloads, checkpoint, batch, trigger)


def start_active_authors(payloads: DataFrame, out: str, checkpoint: str, window: str = "10 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Approximate distinct authors per window. Each batch stores one sketch
    per window it touches; reading merges them, late rows included."""
    def batch(df: DataFrame, batch_id: int) -> None:
        sketches = (decoded(df).where("ok")
                    .groupBy(F.window("sent_at", window).start.alias("window_start"))
                    .agg(F.hll_sketch_agg("msg.user.id", SKETCH_SIZE).alias("authors")))
        sinks.write_batch(sketches, out, batch_id)
    return _start(payloads, checkpoint, batch, trigger)


def read_mention_counts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_counts(spark, out, "window_start timestamp, user_id bigint", ["n"])


def read_active_authors(spark: SparkSession, out: str) -> DataFrame:
    return (sinks.read_batches(spark, out, "window_start timestamp, authors binary").groupBy("window_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors")))


# ------------------------------------------------------------------ ingest
def start_ingest(payloads: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decoded messages appended to ``out/messages``; undecodable payloads
    to ``out/quarantine``. Batch folders make appends exactly-once."""
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = decoded(df).persist()
        sinks.write_batch(rows.where(~F.col("ok")).select("partition", "offset", "sent_at", "value"),
                          f"{out}/quarantine", batch_id)
        sinks.write_batch(rows.where("ok").select(
            "partition", "offset", "sent_at", F.col("msg.id").alias("id"),
            F.col("msg.created_at").alias("created_at"), F.col("msg.text").alias("text"),
            F.col("msg.lang").alias("lang"), F.col("msg.user.id").alias("user_id"),
            F.col("msg.user.screen_name").alias("screen_name"), mention_ids().alias("mention_ids")),
            f"{out}/messages", batch_id)
        rows.unpersist()
    return _start(payloads, checkpoint, batch, trigger)


# -------------------------------------------------------------- republish
def start_republish(payloads: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None, kafka: dict[str, str] | None = None) -> StreamingQuery:
    """English messages as keyless JSON values (id, text, lang, user_id),
    appended to a file stream with Spark's exactly-once file sink, or
    published to a Kafka topic when ``kafka`` gives its options
    (``kafka.bootstrap.servers``, ``topic``)."""
    values = english(decoded(payloads)).select(
        "partition", "offset",
        F.to_json(F.struct(F.col("msg.id").alias("id"), F.col("msg.text").alias("text"),
                           F.col("msg.lang").alias("lang"),
                           F.col("msg.user.id").alias("user_id")),
                  {"ignoreNullFields": "false"}).alias("value"))
    if kafka:
        writer = values.select("value").writeStream.format("kafka").options(**kafka)
    else:
        writer = values.writeStream.format("parquet").option("path", out)
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ----------------------------------------------------------------- preview
def start_preview(payloads: DataFrame, out: str, checkpoint: str, rows: int = 10,
                  trigger: dict | None = None, console: bool = False) -> StreamingQuery:
    """The first ``rows`` raw payloads of each micro-batch, kept per batch
    for inspection, or printed on the console when ``console`` is set."""
    if console:
        return (payloads.writeStream.format("console").option("numRows", rows)
                .option("truncate", "false").option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "2 seconds"})).start())

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df.orderBy("partition", "offset").limit(rows), out, batch_id)
    return _start(payloads, checkpoint, batch, trigger)


# ----------------------------------------------------------------- capture
def start_capture(payloads: DataFrame, subjects: list[str], limit: int, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Archive the first ``limit`` payloads mentioning any subject (as a
    whole lower-cased word), in (sent_at, partition, offset) order, as
    JSON Lines; stops taking rows once ``limit`` are archived, also across
    restarts (earlier batches' archives are counted first)."""
    wanted = sorted({s.lower() for s in subjects})

    def batch(df: DataFrame, batch_id: int) -> None:
        remaining = limit - archived_before(df.sparkSession, out, batch_id)
        if remaining <= 0:
            return
        rows = decoded(df).where("ok")
        hits = (rows.where(F.arrays_overlap(words("msg.text"), F.array(*[F.lit(s) for s in wanted])))
                .orderBy("sent_at", "partition", "offset").limit(remaining))
        sinks.write_batch(hits.select(
            "partition", "offset", "sent_at", F.col("msg.id").alias("id"),
            F.col("msg.user.screen_name").alias("screen_name"), F.col("msg.text").alias("text"),
            F.col("msg.created_at").alias("created_at")), out, batch_id, fmt="json")
    return _start(payloads, checkpoint, batch, trigger)


def archived_before(spark: SparkSession, out: str, batch_id: int) -> int:
    """Captures written by batches before ``batch_id`` (a replayed batch
    does not count its own earlier attempt)."""
    if not sinks.exists(spark, out):
        return 0
    return read_capture(spark, out).where(F.col("batch_id") < batch_id).count()


def capture_until_full(payloads: DataFrame, subjects: list[str], limit: int, out: str,
                       checkpoint: str, trigger: dict | None = None, poll_seconds: float = 1.0) -> None:
    """Run the capture until ``limit`` messages are archived, then stop the
    stream (or until the source is exhausted under an availableNow
    trigger)."""
    query = start_capture(payloads, subjects, limit, out, checkpoint, trigger)
    spark = payloads.sparkSession
    while query.isActive:
        if archived_before(spark, out, 1 << 62) >= limit:
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    if query.exception() is not None:
        raise query.exception()


def read_capture(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(
        "partition int, offset long, sent_at timestamp, id long, screen_name string, text string, "
        "created_at string, batch_id int").json(out)


# ------------------------------------------------------------------ dedupe
def start_dedupe(payloads: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Redeliveries dropped by message id, however late they come.

    The stream's state holds every id seen, with its first position and its
    copies, and never expires; keep it on disk where ids are many
    (``spark.sql.streaming.stateStore.providerClass``). Each batch stores the
    ids it changed. ``is_new`` marks those that no earlier batch had: rows
    that ``read_new_ids`` gives to consumers once.
    """
    rows = decoded(payloads).where(F.col("ok") & F.col("msg.id").isNotNull()).select(
        F.col("msg.id").alias("id"), F.struct("partition", "offset", "sent_at").alias("position"),
        F.current_timestamp().alias("batch_time"))  # one time for all of a batch, also when it is replayed
    seen = rows.groupBy("id").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("copies"),
                                  (F.min("batch_time") == F.max("batch_time")).alias("is_new"))

    def batch(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df.select("id", "first.*", "copies", "is_new"), out, batch_id)

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


_SEEN = "id bigint, partition int, offset bigint, sent_at timestamp, copies bigint, is_new boolean"


def read_new_ids(spark: SparkSession, out: str) -> DataFrame:
    """Each message id once, at the first position of the batch that brought it."""
    return sinks.read_batches(spark, out, _SEEN).where("is_new").select("id", "partition", "offset", "sent_at")


def read_dedupe(spark: SparkSession, out: str) -> DataFrame:
    """Each message id with its first position so far and its number of copies."""
    seen = sinks.read_batches(spark, out, _SEEN).groupBy("id").agg(
        F.min(F.struct("partition", "offset", "sent_at")).alias("first"), F.max("copies").alias("copies"))
    return seen.select("id", "first.*", "copies")


# ---------------------------------------------------------------- lateness
def start_arrivals(deliveries: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Sending and arrival times of all deliveries, appended to a table."""
    return (deliveries.select("sent_at", "received_at").writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Per UTC hour of sending: payloads, late ones and the greatest lateness.

    A payload is late by how much later the latest-sent one was sent among
    those that had arrived before it. That needs a running maximum over all
    arrivals; it is taken over distinct arrival times, so any number of
    payloads may arrive at once.
    """
    rows = spark.read.schema("sent_at timestamp, received_at timestamp").parquet(out)
    latest = rows.groupBy("received_at").agg(F.max("sent_at").alias("latest"))
    before = running_before(latest, [], [F.col("received_at")], "latest", "latest_before", "max")
    late = F.greatest(F.unix_micros("latest_before") - F.unix_micros("sent_at"), F.lit(0))
    return (rows.join(before.select("received_at", "latest_before"), "received_at")
            .select(utc_hour("sent_at").alias("window_start"), F.coalesce(late, F.lit(0)).alias("late"))
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("payloads"), F.count_if(F.col("late") > 0).alias("late"),
                                         F.floor(F.max("late") / 1000).alias("max_late_ms")))


# ---------------------------------------------------------- trending words
def start_trending_words(deliveries: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Frequent words of English messages, as one sketch for each hour of
    sending that a batch touches. Mentions, links, repost marks and stop words
    don't count."""
    def batch(df: DataFrame, batch_id: int) -> None:
        text = F.regexp_replace(F.regexp_replace("msg.text", MENTION_PATTERN, ""), LINK_PATTERN, "")
        found = (english(decoded(df)).select(utc_hour("sent_at").alias("hour"), F.explode(words(text)).alias("word"))
                 .where(~F.col("word").isin("rt", *stop_words())))
        sketches = found.groupBy("hour").agg(F.expr(f"approx_top_k_accumulate(word, {SKETCHED_WORDS})").alias("words"))
        sinks.write_batch(sketches, out, batch_id)
    return _start(deliveries, checkpoint, batch, trigger)


def read_trending_words(spark: SparkSession, out: str, k: int = 20) -> DataFrame:
    """(window_start, word, n): the ``k`` most used words of the day after
    every full hour. Late messages are in the sketches of their own hour."""
    stored = spark.read.parquet(out).drop("batch_id")
    hourly = stored.groupBy("hour").agg(F.expr(f"approx_top_k_combine(words, {SKETCHED_WORDS})").alias("words"))
    starts = F.expr(f"explode(transform(sequence(0, {TRENDING_HOURS - 1}), h -> hour - h * interval 1 hour))")
    daily = (hourly.select(starts.alias("window_start"), "words").groupBy("window_start")
             .agg(F.expr(f"approx_top_k_combine(words, {SKETCHED_WORDS})").alias("words")))
    return (daily.select("window_start", F.expr(f"explode(approx_top_k_estimate(words, {k}))").alias("top"))
            .select("window_start", F.col("top.item").alias("word"), F.col("top.count").alias("n")))


# ---------------------------------------------------------------- training
def start_training(labelled: DataFrame, vocabulary: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """A sentiment model kept up to date from labelled messages.

    Each batch updates the model that the batch before it stored, and stores
    the result under its own number. A batch that is run again after a stop
    starts from the same model, so no row is learned twice or lost.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        model = read_model(df.sparkSession, out, vocabulary, batch_id)
        sinks.write_batch(learn(model, df), out, batch_id)
    return _start(labelled, checkpoint, batch, trigger)


def read_model(spark: SparkSession, out: str, vocabulary: DataFrame, before: int = 1 << 31) -> DataFrame:
    """The model stored by the last batch with a number below ``before``; a
    new one if there is none."""
    models = sinks.read_batches(spark, out, MODEL_SCHEMA).where(F.col("batch_id") < before)
    last = models.agg(F.max("batch_id")).first()[0]
    return new_model(vocabulary) if last is None else models.where(F.col("batch_id") == last).drop("batch_id")
