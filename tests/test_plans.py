"""Plan shape: Python runs only for HTML parsing, filters reach the scans,
and per-group work is partitioned."""

import re

import pytest

from chirpflow.plans import corpus, messages, pages, relational, social

PYTHON_NODES = re.compile(r"PythonUDF|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")

JVM_ONLY = [
    messages.english_word_count, messages.tokenize_messages, messages.term_frequency,
    messages.score_tweets, messages.sentiment_by_author, messages.daily_sentiment_counts,
    messages.mention_graph, messages.mention_nodes, social.home_feeds, social.author_feed,
    social.follow_suggestions, social.follow_lists, social.last_activity, social.validate_registrations,
    social.concat_daily_posts, corpus.skipgram_pairs, corpus.positional_context, corpus.split_sentences,
    relational.join_then_filter,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    assert not PYTHON_NODES.search(_plan(job(spark, small_dir)))


def test_pages_parse_in_python_after_a_jvm_filter(spark, small_dir):
    plan = _plan(pages.quote_snapshots(spark, small_dir))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan
    assert "Contains(lower(html" in re.sub(r"#\d+", "", plan)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(messages.score_tweets(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in plan
    assert "ReadSchema: struct<id:bigint,text:string,lang:string>" in plan


@pytest.mark.parametrize("job", [social.author_feed, social.home_feeds, social.follow_suggestions],
                         ids=lambda j: j.__name__)
def test_group_limits_are_partial_before_the_shuffle(spark, small_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan
    windows = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    assert windows and all("#" in w for w in windows)
