"""Message-archive jobs agree with their expected-result SQL."""

import pytest

from chirpflow.plans import messages as m
from tests.sqlcheck import assert_same, duck

# Jobs keyed by message id keep one row per id. In the odd tables some ids
# repeat with different content, so there only key uniqueness and the id
# set are checked; elsewhere repeated ids are exact copies.
PER_ID = [
    (m.strip_entities, m.STRIP_ENTITIES_SQL),
    (m.tokenize_messages, m.TOKENIZE_MESSAGES_SQL),
    (m.score_tweets, m.SCORE_TWEETS_SQL),
    (m.sentiment_by_author, m.SENTIMENT_BY_AUTHOR_SQL),
]
EXACT = [
    (m.tfidf_features, m.TFIDF_FEATURES_SQL),
    (m.message_flags, m.MESSAGE_FLAGS_SQL),
    (m.term_frequency, m.TERM_FREQUENCY_SQL),
    (m.mention_triangles, m.MENTION_TRIANGLES_SQL),
    (m.english_word_count, m.ENGLISH_WORD_COUNT_SQL),
    (m.daily_sentiment_counts, m.DAILY_SENTIMENT_COUNTS_SQL),
    (m.mention_graph, m.MENTION_GRAPH_SQL),
    (m.mention_nodes, m.MENTION_NODES_SQL),
    (m.mention_edges, m.MENTION_EDGES_SQL),
    (m.mention_graph_size, m.MENTION_GRAPH_SIZE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT + PER_ID, ids=[c[0].__name__ for c in EXACT + PER_ID])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job", [m.strip_entities, m.tokenize_messages, m.score_tweets], ids=lambda j: j.__name__)
def test_one_row_per_message_on_odd_rows(spark, odd_dir, job):
    ids = [r[0] for r in job(spark, odd_dir).select("id").collect()]
    assert len(ids) == len(set(ids))
    con = duck(odd_dir)
    lang = " WHERE lang = 'en'" if job is m.score_tweets else ""
    want = {r[0] for r in con.execute(f"SELECT DISTINCT id FROM tweets{lang}").fetchall()}
    assert set(ids) == want


def test_daily_counts_do_not_depend_on_session_zone(spark, mid_dir):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(m.daily_sentiment_counts(spark, mid_dir), mid_dir, m.DAILY_SENTIMENT_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
