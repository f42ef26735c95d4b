"""Corpus and join jobs agree with their expected-result SQL."""

import pytest

from chirpflow.plans import corpus as c
from chirpflow.plans import relational as r
from tests.sqlcheck import assert_same

CASES = [
    (c.split_sentences, c.SPLIT_SENTENCES_SQL),
    (c.corpus_stats, c.CORPUS_STATS_SQL),
    (c.skipgram_pairs, c.SKIPGRAM_PAIRS_SQL),
    (c.positional_context, c.POSITIONAL_CONTEXT_SQL),
    (c.one_hot_context, c.ONE_HOT_CONTEXT_SQL),
    (r.join_then_filter, r.KEY_RANGE_JOIN_SQL),
    (r.filter_then_join, r.KEY_RANGE_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_join_orders_give_one_plan(spark, mid_dir):
    a = r.join_then_filter(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    b = r.filter_then_join(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    strip = lambda s: __import__("re").sub(r"#\d+L?", "", s)
    assert strip(a) == strip(b)
    assert "PushedFilters: [IsNotNull(c_custkey), LessThan(c_custkey,10)]" in \
        r.join_then_filter(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
