"""Jobs over plain-text corpus files: sentences, statistics, contexts and
word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import embeddings as emb
from chirpflow.session import new_run_dir
from chirpflow.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "corpus_files").select("file_id", "value")


def split_sentences(spark: SparkSession, base: str) -> DataFrame:
    return emb.sentences(_files(spark, base))


def corpus_stats(spark: SparkSession, base: str) -> DataFrame:
    return emb.corpus_stats(_files(spark, base))


def skipgram_pairs(spark: SparkSession, base: str) -> DataFrame:
    return emb.skipgram_pairs(emb.sentences(_files(spark, base)))


def positional_context(spark: SparkSession, base: str) -> DataFrame:
    return emb.positional_context(_files(spark, base))


def one_hot_context(spark: SparkSession, base: str) -> DataFrame:
    return emb.one_hot_context(_files(spark, base))


def word_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Skip-gram vectors of every corpus word, saved as a table."""
    vectors = emb.train_word_vectors(emb.training_sentences(_files(spark, base)))
    path = new_run_dir(spark, "word_vectors")
    vectors.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- expected-result SQL
_WORDS = r"coalesce(regexp_extract_all(lower({t}), '[\p{{L}}\p{{N}}_]+'), [])"
_SENTS = f"""
s AS (SELECT file_id, unnest(string_split(value, '.')) AS piece,
             generate_subscripts(string_split(value, '.'), 1) - 1 AS sentence_no FROM corpus_files),
st AS (SELECT file_id, sentence_no::INTEGER AS sentence_no, {_WORDS.format(t='piece')} AS tokens FROM s)"""
_LONG = "regexp_extract_all(lower(value), '[a-zé]{4,}')"

SPLIT_SENTENCES_SQL = f"""
WITH {_SENTS}
SELECT file_id, sentence_no, tokens FROM st
"""

CORPUS_STATS_SQL = f"""
SELECT file_id, len({_WORDS.format(t='value')})::BIGINT AS words,
       len(list_distinct({_WORDS.format(t='value')}))::BIGINT AS distinct_words,
       len(string_split(value, '.'))::BIGINT AS sentences
FROM corpus_files
"""

SKIPGRAM_PAIRS_SQL = f"""
WITH {_SENTS},
w AS (SELECT file_id, sentence_no, tokens, unnest(tokens) AS centre,
             generate_subscripts(tokens, 1) - 1 AS pos FROM st),
c AS (SELECT file_id, sentence_no, pos, centre,
             list_filter(tokens[greatest(pos - 2, 0) + 1 : least(pos + 2, len(tokens) - 1) + 1],
                         lambda x: x <> centre) AS ctx FROM w)
SELECT file_id, sentence_no, pos::INTEGER AS pos, centre, unnest(ctx) AS context FROM c WHERE len(ctx) = 4
"""

POSITIONAL_CONTEXT_SQL = f"""
WITH l AS (SELECT file_id, {_LONG} AS w FROM corpus_files),
p AS (SELECT file_id, w, generate_subscripts(w, 1) - 1 AS pos FROM l)
SELECT file_id, pos::INTEGER AS pos, w[pos + 1] AS centre, w[pos - 1] AS m2, w[pos] AS m1,
       w[pos + 2] AS p1, w[pos + 3] AS p2
FROM p WHERE pos >= 3 AND pos <= len(w) - 3
"""

ONE_HOT_CONTEXT_SQL = f"""
WITH l AS (SELECT file_id, {_LONG} AS w FROM corpus_files),
v AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS idx
      FROM (SELECT DISTINCT unnest(w) AS term FROM l)),
n AS (SELECT count(*)::INTEGER AS vocab_size FROM v),
p AS (SELECT file_id, w, generate_subscripts(w, 1) - 1 AS pos FROM l)
SELECT file_id, pos::INTEGER AS pos,
       (SELECT idx FROM v WHERE term = w[pos + 1]) AS centre_idx,
       (SELECT idx FROM v WHERE term = w[pos - 1]) AS m2_idx,
       (SELECT idx FROM v WHERE term = w[pos]) AS m1_idx,
       (SELECT idx FROM v WHERE term = w[pos + 2]) AS p1_idx,
       (SELECT idx FROM v WHERE term = w[pos + 3]) AS p2_idx,
       n.vocab_size
FROM p, n WHERE pos >= 3 AND pos <= len(w) - 3
"""
