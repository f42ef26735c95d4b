"""Streaming jobs survive restarts and replayed batches.

The payload table is cut into several files by offset. A stream first
sees half of them, stops, then restarts from its checkpoint after the
rest arrive; finally the last batch's commit marker is removed so Spark
replays it. Results must equal the jobs run once over everything.
"""

import glob
import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from chirpflow.functions.text import message_tokens
from chirpflow.operators import evaluation, models, online
from chirpflow.operators.vocabulary import feature_vocabulary
from chirpflow.plans import streams as S
from chirpflow.sources.tables import DELIVERY_SCHEMA, LABELLED_SCHEMA, PAYLOAD_SCHEMA, read_payloads, read_table
from chirpflow.streaming import jobs
from chirpflow.streaming.sources import payload_files
from tests.sqlcheck import rows_of_spark, rows_of_sql

PARTS = 6


@pytest.fixture(scope="module")
def chunks(spark, mid_dir):
    """Payload rows split into files by offset range (first half, second half)."""
    folder = tempfile.mkdtemp(prefix="payload-chunks-")
    rows = read_payloads(spark, mid_dir)
    top = rows.agg(F.max("offset")).first()[0] + 1
    paths = []
    for i in range(PARTS):
        lo, hi = top * i // PARTS, top * (i + 1) // PARTS
        p = f"{folder}/all/chunk={i}"
        rows.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.parquet(p)
        paths.append(glob.glob(f"{p}/*.parquet")[0])
    return paths


def _arrive(src, paths, first):
    """Copy chunk files into the source folder with increasing modification
    times, as files arriving one after another would have."""
    for i, p in enumerate(paths, start=first):
        dest = f"{src}/part-{i}.parquet"
        shutil.copy(p, dest)
        os.utime(dest, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _run_in_two_steps_then_replay(spark, chunks, start, *args, schema=PAYLOAD_SCHEMA, **kwargs):
    run = tempfile.mkdtemp(prefix="stream-run-")
    src, out, ckpt = f"{run}/src", f"{run}/out", f"{run}/ckpt"
    os.makedirs(src)
    trig = {"availableNow": True}
    _arrive(src, chunks[: PARTS // 2], 0)
    start(payload_files(spark, src, 1, schema), *args, out=out, checkpoint=ckpt,
          trigger=trig, **kwargs).awaitTermination()
    _arrive(src, chunks[PARTS // 2:], PARTS // 2)
    start(payload_files(spark, src, 1, schema), *args, out=out, checkpoint=ckpt,
          trigger=trig, **kwargs).awaitTermination()
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    start(payload_files(spark, src, 1, schema), *args, out=out, checkpoint=ckpt,
          trigger=trig, **kwargs).awaitTermination()
    return out


def test_word_count_restart(spark, mid_dir, chunks):
    out = _run_in_two_steps_then_replay(spark, chunks, jobs.start_word_count)
    assert rows_of_spark(jobs.read_word_count(spark, out)) == rows_of_sql(mid_dir, S.STREAM_WORD_COUNT_SQL)


def test_sentiment_counts_restart(spark, mid_dir, chunks):
    out = _run_in_two_steps_then_replay(spark, chunks, jobs.start_sentiment_counts,
                                        read_table(spark, mid_dir, "word_list"),
                                        read_table(spark, mid_dir, "term_weights"))
    assert rows_of_spark(jobs.read_sentiment_counts(spark, out)) == \
        rows_of_sql(mid_dir, S.STREAM_SENTIMENT_COUNTS_SQL)
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == read_payloads(spark, mid_dir).count() - \
        S.decode_payloads(spark, mid_dir).where("ok").count()


def test_score_messages_restart(spark, mid_dir, chunks):
    out = _run_in_two_steps_then_replay(spark, chunks, jobs.start_score_messages,
                                        read_table(spark, mid_dir, "word_list"),
                                        read_table(spark, mid_dir, "term_weights"))
    assert rows_of_spark(jobs.read_score_messages(spark, out)) == \
        rows_of_sql(mid_dir, S.STREAM_SCORE_MESSAGES_SQL)


def test_ingest_restart(spark, mid_dir, chunks):
    out = _run_in_two_steps_then_replay(spark, chunks, jobs.start_ingest)
    got = spark.read.parquet(f"{out}/messages").drop("batch_id")
    assert rows_of_spark(got) == rows_of_sql(mid_dir, S.INGEST_PAYLOAD_STREAM_SQL)


def test_mention_counts_restart(spark, mid_dir, chunks):
    out = _run_in_two_steps_then_replay(spark, chunks, jobs.start_mention_counts)
    assert rows_of_spark(jobs.read_mention_counts(spark, out)) == \
        rows_of_sql(mid_dir, S.STREAM_MENTION_COUNTS_SQL)


def test_capture_stops_at_limit_across_restarts(spark, mid_dir, chunks):
    out = _run_in_two_steps_then_replay(spark, chunks, jobs.start_capture, ["love"], 25)
    got = jobs.read_capture(spark, out)
    assert got.count() == 25
    firsts = rows_of_sql(mid_dir, S.STREAM_CAPTURE_SQL.replace("LIMIT 10000", "LIMIT 25"))
    assert rows_of_spark(got.select("partition", "offset", "id", "screen_name", "text", "created_at")) \
        == firsts


def test_dedupe_hands_each_id_on_once(spark, mid_dir, chunks):
    # the oldest payloads come last, long after their redeliveries
    out = _run_in_two_steps_then_replay(spark, chunks[1:] + chunks[:1], jobs.start_dedupe)
    assert rows_of_spark(jobs.read_dedupe(spark, out)) == rows_of_sql(mid_dir, S.DEDUPE_PAYLOADS_SQL)
    ids = [r.id for r in jobs.read_new_ids(spark, out).collect()]
    assert len(ids) == len(set(ids)) == jobs.read_dedupe(spark, out).count()


@pytest.fixture(scope="module")
def deliveries(spark, mid_dir):
    """Topic deliveries in files that don't follow the order of arrival."""
    folder = tempfile.mkdtemp(prefix="deliveries-") + "/rows"
    read_table(spark, mid_dir, "topic_deliveries").repartition(PARTS, "offset").write.parquet(folder)
    return sorted(glob.glob(f"{folder}/*.parquet"))[:PARTS]


def test_lateness_does_not_depend_on_files(spark, mid_dir, deliveries):
    out = _run_in_two_steps_then_replay(spark, deliveries, jobs.start_arrivals, schema=DELIVERY_SCHEMA)
    assert rows_of_spark(jobs.read_late_rows(spark, out)) == rows_of_sql(mid_dir, S.STREAM_LATE_ROWS_SQL)


def test_trending_words_stay_within_their_error(spark, mid_dir, deliveries):
    out = _run_in_two_steps_then_replay(spark, deliveries, jobs.start_trending_words, schema=DELIVERY_SCHEMA)
    exact, found = {}, {}
    for window, word, n in rows_of_sql(mid_dir, S.DAILY_WORDS_SQL):
        exact.setdefault(window, {})[word] = n
    for window, word, n in rows_of_spark(jobs.read_trending_words(spark, out, k=20)):
        found.setdefault(window, {})[word] = n
    assert set(found) == set(exact)
    for window, counts in exact.items():
        total, top = sum(counts.values()), sorted(counts.values(), reverse=True)[:20]
        assert len(found[window]) == len(top)
        assert all(abs(n - counts[word]) <= total / 2000 for word, n in found[window].items())
        assert {w for w, n in counts.items() if n > top[-1] + total / 1000} <= set(found[window])
        assert all(counts[word] >= top[-1] - total / 1000 for word in found[window])


def test_training_learns_each_row_once(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="labelled-") + "/rows"
    rows = read_table(spark, mid_dir, "labelled_tweets")
    rows.repartition(PARTS, "id").write.parquet(folder)
    parts = sorted(glob.glob(f"{folder}/*.parquet"))[:PARTS]
    vocabulary = feature_vocabulary(read_table(spark, mid_dir, "word_list"))
    out = _run_in_two_steps_then_replay(spark, parts, jobs.start_training, vocabulary, schema=LABELLED_SCHEMA)
    model = online.new_model(vocabulary)
    for part in parts:
        model = online.learn(model, spark.read.parquet(part)).checkpoint()
    weights = {r.term: r.weight for r in jobs.read_model(spark, out, vocabulary).collect()}
    assert weights == pytest.approx({r.term: r.weight for r in model.collect()})
    assert len(weights) == vocabulary.count() and all(map(math.isfinite, weights.values()))
    scored = (rows.select(models.binary_label().alias("label"), F.monotonically_increasing_id().alias("row"), "text")
              .select("label", "row", F.explode_outer(message_tokens("text")).alias("term"))
              .join(model, "term", "left").groupBy("row", "label").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("score")))
    assert evaluation.roc_auc(scored, "score", "label") > 0.7


def test_capture_stops_a_running_stream_at_the_limit(spark, mid_dir, chunks):
    run = tempfile.mkdtemp(prefix="capture-")
    src = f"{run}/src"
    os.makedirs(src)
    _arrive(src, chunks, 0)
    jobs.capture_until_full(payload_files(spark, src, max_files_per_trigger=1), ["love"], 5,
                            f"{run}/out", f"{run}/ckpt", trigger={"processingTime": "1 second"},
                            poll_seconds=0.5)
    assert jobs.read_capture(spark, f"{run}/out").count() == 5
