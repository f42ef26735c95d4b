"""Jobs spread their work over more tasks as their tables grow, with the same results."""

import random

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import embeddings, models, social
from chirpflow.plans import corpus, messages


def test_word_vectors_of_a_large_corpus_are_trained_in_parallel(spark, monkeypatch):
    class Asked(Exception):
        pass

    def word2vec(**params):
        raise Asked(params["numPartitions"], params["maxIter"])

    monkeypatch.setattr(embeddings, "Word2Vec", word2vec)
    sents = spark.range(4000).select(F.array_repeat(F.lit("word"), 1000).alias("tokens"))
    with pytest.raises(Asked) as asked:
        embeddings.train_word_vectors(sents)
    assert asked.value.args == (8, 25)


def test_much_text_in_one_input_split_is_split_into_words_by_many_tasks(spark, monkeypatch, tmp_path):
    class Asked(Exception):
        pass

    class Word2Vec:
        def __init__(self, **params):
            pass

        def fit(self, sents):
            raise Asked(sents.rdd.getNumPartitions(), sents.count(), sents.agg(F.sum(F.size("tokens"))).first()[0])

    monkeypatch.setattr(embeddings, "Word2Vec", Word2Vec)
    files = spark.range(9).selectExpr("id as file_id", "repeat('Some words. ', 100000) as value").coalesce(1)
    files.write.parquet(f"{tmp_path}/corpus_files.parquet")
    for train in (lambda: corpus.word_embeddings(spark, str(tmp_path)), lambda: embeddings.similar_words(files)):
        with pytest.raises(Asked) as asked:
            train()
        assert asked.value.args == (3, 900_009, 1_800_000)


def test_suggestions_by_way_of_popular_accounts(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 120), rng.choice([1, 2, 3, 4, rng.randint(1, 130)])) for _ in range(900)]
    edges += [(hub, rng.randint(1, 130)) for hub in (1, 2, 3, 4) for _ in range(40)]
    followers = spark.createDataFrame(edges + edges[:50] + [(None, 1), (1, None), (5, 5)], "follower_id long, followed_id long")
    members = spark.range(1, 121)
    follows = {a: {c for b, c in edges if b == a and c != a} for a in range(1, 131)}
    want = []
    for a in follows:
        scores = {}
        for b in follows[a]:
            for c in follows[b] - follows[a] - {a}:
                if c <= 120:
                    scores[c] = scores.get(c, 0) + 1
        want += [(a, i + 1, c, n) for i, (c, n) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5])]
    for popular in (1, 20, 10_000):
        assert sorted(map(tuple, social.follow_suggestions(members, followers, popular=popular).collect())) == want


def test_terms_are_counted_in_tasks_of_few_messages(spark, tmp_path, monkeypatch):
    spark.range(900).selectExpr("id", "'good day' as text", "'en' as lang").write.parquet(f"{tmp_path}/tweets.parquet")
    monkeypatch.setattr(messages, "MESSAGES_PER_TASK", 30)
    terms = messages._message_terms(spark, str(tmp_path), spark.createDataFrame([("good",), ("day",)], "term string"))
    assert terms.rdd.getNumPartitions() == 30 and terms.count() == 1800


def test_forest_rows_are_spread_by_their_binned_size(spark):
    rows = spark.range(1000).coalesce(1)
    spread = models.spread_for_forest(rows, width=1000, task_bytes=400_000)
    assert spread.rdd.getNumPartitions() == 10 and spread.count() == 1000
    assert models.spread_for_forest(rows, width=10).rdd.getNumPartitions() == 1
