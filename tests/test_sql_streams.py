"""Topic jobs (batch and streaming) agree with their expected-result SQL."""

import json

import pytest

from chirpflow.plans import streams as S
from tests.sqlcheck import assert_same, duck

CASES = [
    (S.decode_payloads, S.DECODE_PAYLOADS_SQL),
    (S.dedupe_payloads, S.DEDUPE_PAYLOADS_SQL),
    (S.stream_word_count, S.STREAM_WORD_COUNT_SQL),
    (S.stream_sentiment_counts, S.STREAM_SENTIMENT_COUNTS_SQL),
    (S.stream_score_messages, S.STREAM_SCORE_MESSAGES_SQL),
    (S.stream_mention_counts, S.STREAM_MENTION_COUNTS_SQL),
    (S.ingest_payload_stream, S.INGEST_PAYLOAD_STREAM_SQL),
    (S.stream_capture, S.STREAM_CAPTURE_SQL),
    (S.stream_late_rows, S.STREAM_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_republished_values_round_trip(spark, mid_dir):
    got = {(r.partition, r.offset): json.loads(r.value)
           for r in S.republish_english_messages(spark, mid_dir).collect()}
    con = duck(mid_dir)
    rows = con.execute(S.STREAM_SCORE_MESSAGES_SQL).fetchall()
    assert set(got) == {(r[0], r[1]) for r in rows}
    for v in got.values():
        assert set(v) == {"id", "text", "lang", "user_id"} and v["lang"] == "en" and v["text"]


def test_active_authors_within_tolerance(spark, mid_dir):
    got = {r.window_start: r.authors for r in S.stream_active_authors(spark, mid_dir).collect()}
    con = duck(mid_dir)
    want = dict(con.execute(f"""
        WITH {S._DECODED}
        SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, sent_at)), count(DISTINCT m.user.id)
        FROM j WHERE ok GROUP BY 1""").fetchall())
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= max(0.05 * v, 0), (k, got[k], v)
