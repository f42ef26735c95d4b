"""Jobs over the message archive: word counts, tokens, features, scores
and the mention graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import text as tx
from chirpflow.functions.dates import message_day, message_time
from chirpflow.operators import graph
from chirpflow.operators.common import MAX_BROADCAST_ROWS, row_count_at_most
from chirpflow.operators.sentiment import with_margin, with_message_tokens
from chirpflow.operators.vocabulary import feature_vocabulary, stop_words
from chirpflow.session import new_run_dir
from chirpflow.sources.files import read_json_archive
from chirpflow.sources.tables import read_messages, read_table

ENGLISH = "en"
# Messages whose terms one task counts.
MESSAGES_PER_TASK = 20_000


def _english(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("lang") == ENGLISH)


def _distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per message id. Repeated archive rows are copies; should
    copies ever differ, the smallest whole row is kept, so the choice does
    not depend on partitioning or on which task attempt ran."""
    others = [c for c in rows.columns if c != "id"]
    if not others:
        return rows.distinct()
    return (rows.groupBy("id").agg(F.min(F.struct(*others)).alias("_r"))
            .select("id", *[F.col(f"_r.{c}").alias(c) for c in others]))


def _whole_row() -> Column:
    """A hash of all columns of a row."""
    return F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256)


def english_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each lower-cased word over all English messages."""
    msgs = _english(read_messages(spark, base)).select("text")
    return (msgs.select(F.explode(tx.words("text")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def load_message_archives(spark: SparkSession, path: str) -> DataFrame:
    """Messages from files of one JSON array each, stored as one flat table."""
    messages = read_json_archive(spark, path, json_array=True).select(
        "id", "created_at", "text", "lang", F.col("user.id").alias("user_id"), "user.screen_name",
        F.coalesce("entities.user_mentions.id", F.array().cast("array<bigint>")).alias("mention_ids"))
    table = new_run_dir(spark, "messages")
    messages.write.parquet(table)
    return spark.read.parquet(table)


def approx_top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of English messages.

    Counting is a partial-then-final hash aggregate whose state is one row
    per distinct word (bounded by the language, not the data volume), and
    the top ``k`` is a bounded take-ordered, so the counts come out exact;
    that is within any error an approximate sketch would allow.
    """
    counts = english_word_count(spark, base)
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k)


def approx_distinct_mentioned(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct mentioned users per UTC day (HyperLogLog++)."""
    msgs = _english(read_messages(spark, base))
    mentions = msgs.select(message_day("created_at").alias("day"),
                           F.explode("entities.user_mentions.id").alias("uid"))
    return (mentions.where(F.col("uid").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("uid", rsd).alias("mentioned")))


def message_flags(spark: SparkSession, base: str) -> DataFrame:
    """0/1 flags for ``RT``, ``@`` and ``http`` in each message's raw text.

    Rows equal in every column are one message; rows that only share an id
    are not.
    """
    return read_messages(spark, base).distinct().select(
        "id", tx.contains_flag("text", "RT").alias("has_rt"),
        tx.contains_flag("text", "@").alias("has_at"),
        tx.contains_flag("text", "http").alias("has_http"))


def strip_entities(spark: SparkSession, base: str) -> DataFrame:
    """Delete mentions and links, then tokenize keeping case."""
    toks = read_messages(spark, base).select("id", tx.strip_entities("text").alias("tokens"))
    return _distinct_messages(toks)


def tokenize_messages(spark: SparkSession, base: str) -> DataFrame:
    """Masked tokens of every message that are known words, in order."""
    msgs = read_messages(spark, base).select("id", "text").withColumn("_row", F.monotonically_increasing_id())
    toks = with_message_tokens(msgs, "text", read_table(spark, base, "word_list"), ["_row"])
    return _distinct_messages(toks.select("id", "tokens"))


def _message_terms(spark: SparkSession, base: str, vocabulary: DataFrame) -> DataFrame:
    """(id, row, term, tf): how often each English message has each term of
    ``vocabulary``. Rows equal in every column are one message; those that only
    share an id are not.

    Terms take far more memory than the tokens they are counted from, so messages
    are dealt by id over as many tasks as their number calls for. Dropping
    repeated rows and all counting by message reuse that partitioning."""
    english = _english(read_messages(spark, base))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-english.count() // MESSAGES_PER_TASK))
    msgs = english.select("id", "text", _whole_row().alias("row"))
    toks = (with_message_tokens(msgs, "text", vocabulary, ["id", "row"]).select("id", "row", "tokens")
            .repartition(tasks, "id"))
    return (toks.dropDuplicates(["id", "row"]).select("id", "row", F.explode("tokens").alias("term"))
            .groupBy("id", "row", "term").agg(F.count(F.lit(1)).alias("tf")))


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Long-form (id, term, tf) counts of feature terms per English message."""
    return _message_terms(spark, base, feature_vocabulary(read_table(spark, base, "word_list"))).drop("row")


def tfidf_features(spark: SparkSession, base: str, min_doc_freq: int = 100) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)), zero where df < ``min_doc_freq``, over the
    N distinct English messages. Those that share an id are added up."""
    known = read_table(spark, base, "word_list")
    n_docs = _english(read_messages(spark, base)).select(_whole_row()).distinct().count()
    tf = _message_terms(spark, base, known)
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # no more terms than the word list has
    small = row_count_at_most(known, MAX_BROADCAST_ROWS) is not None
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + F.lit(1.0)))
    return (tf.groupBy("id", "term").agg(F.sum("tf").alias("tf"))
            .join(F.broadcast(doc_freq) if small else doc_freq, "term")
            .select("id", "term", "tf", F.when(F.col("df") < min_doc_freq, F.lit(0.0)).otherwise(F.col("tf") * idf).alias("weight")))


def _scored(spark: SparkSession, base: str, columns: list) -> DataFrame:
    """Every English archive row scored by the shipped model, keeping
    ``columns``; each row gets its own key for the exact join path."""
    msgs = (_english(read_messages(spark, base)).select("text", *columns)
            .withColumn("_row", F.monotonically_increasing_id()))
    toks = with_message_tokens(msgs, "text", read_table(spark, base, "word_list"), ["_row"])
    return with_margin(toks, "tokens", read_table(spark, base, "term_weights"), ["_row"])


def score_tweets(spark: SparkSession, base: str) -> DataFrame:
    """Margin and class of every English message under the shipped model.

    Rows are scored where they are read; only (id, margin, prediction)
    crosses the de-duplicating shuffle."""
    scored = _scored(spark, base, ["id"]).select("id", "margin", "prediction")
    return _distinct_messages(scored)


def sentiment_by_author(spark: SparkSession, base: str) -> DataFrame:
    """Per author: English messages, positive ones and their share. Rows
    that repeat in full count once."""
    scored = _scored(spark, base, [_whole_row().alias("row"), F.col("user.id").alias("author_id")])
    distinct = scored.select("row", "author_id", "prediction").distinct()
    return (distinct.groupBy("author_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("prediction").cast("long").alias("positive"))
            .withColumn("share", F.col("positive") / F.col("messages")))


def daily_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Negative and positive English messages per UTC day (every row)."""
    scored = _scored(spark, base, [message_day("created_at").alias("day")])
    return (scored.groupBy("day")
            .agg(F.count_if(F.col("prediction") == 0).alias("neg"),
                 F.count_if(F.col("prediction") == 1).alias("pos")))


def scored_times(spark: SparkSession, base: str) -> DataFrame:
    """(at, prediction) of every English message with a readable time."""
    return _scored(spark, base, [message_time("created_at").alias("at")]).where("at is not null").select("at", "prediction")


def mention_graph(spark: SparkSession, base: str) -> DataFrame:
    return graph.mention_adjacency(read_messages(spark, base))


def mention_edges(spark: SparkSession, base: str) -> DataFrame:
    """One row per mention: author, mentioned id, message id, position."""
    return graph.mention_edges(read_messages(spark, base)).where(F.col("dst").isNotNull())


def mention_nodes(spark: SparkSession, base: str) -> DataFrame:
    return graph.mention_nodes(read_messages(spark, base))


def mention_graph_size(spark: SparkSession, base: str) -> DataFrame:
    return graph.mention_graph_size(read_messages(spark, base))


def mention_triangles(spark: SparkSession, base: str) -> DataFrame:
    """How tightly each user's contacts are linked to one another."""
    return graph.mention_triangles(read_messages(spark, base))


def mention_components(spark: SparkSession, base: str) -> DataFrame:
    return graph.connected_components(read_messages(spark, base))


def mention_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return graph.pagerank(read_messages(spark, base))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB fragments composed into the SQL statements below.
_WORDS = r"regexp_extract_all(lower({t}), '[\p{{L}}\p{{N}}_]+')"
_MASKED = ("replace(regexp_replace(regexp_replace({t}, '@[a-zA-Z0-9_]*', "
           "'pseudotwitterreplacement', 'g'), 'http(s)?://[a-zA-Z0-9./\\-]*', "
           "'linkwebsitereplacement', 'g'), 'RT', 'retweetreplacement')")
_MSG_TOKENS = _WORDS.format(t=_MASKED.format(t="text"))
_DAY = "(strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC')::DATE"
# Kept tokens of distinct messages m(id, ...), in order, with a vocabulary v.
_KEPT = f"""
vocab AS (SELECT list(DISTINCT term) AS terms FROM word_list),
tok AS (SELECT m.*, list_filter(coalesce({_MSG_TOKENS}, []), lambda x: list_contains(vocab.terms, x)) AS tokens
        FROM m, vocab)"""
_SCORED = _KEPT + """,
ex AS (SELECT tok.rid, unnest(tok.tokens) AS term FROM tok),
sc AS (SELECT ex.rid, sum(coalesce(w.weight, 0)) AS s FROM ex LEFT JOIN term_weights w USING (term) GROUP BY ex.rid),
scored AS (SELECT tok.*, coalesce(sc.s, 0.0)::DOUBLE AS margin,
                  CASE WHEN coalesce(sc.s, 0.0) > 0 THEN 1 ELSE 0 END AS prediction
           FROM tok LEFT JOIN sc USING (rid))"""

ENGLISH_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_WORDS.format(t='text')}) AS word FROM tweets WHERE lang = 'en')
GROUP BY word
"""

MESSAGE_FLAGS_SQL = """
SELECT id,
       CASE WHEN text IS NULL THEN NULL WHEN contains(text, 'RT') THEN 1 ELSE 0 END AS has_rt,
       CASE WHEN text IS NULL THEN NULL WHEN contains(text, '@') THEN 1 ELSE 0 END AS has_at,
       CASE WHEN text IS NULL THEN NULL WHEN contains(text, 'http') THEN 1 ELSE 0 END AS has_http
FROM (SELECT DISTINCT * FROM tweets)
"""

STRIP_ENTITIES_SQL = r"""
SELECT DISTINCT id, coalesce(regexp_extract_all(
    regexp_replace(regexp_replace(text, '@[A-Za-z0-9]*', '', 'g'), 'http(s)?://[a-zA-Z0-9./\-]*', '', 'g'),
    '[\p{L}\p{N}_]+'), []) AS tokens
FROM tweets
"""

TOKENIZE_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT id, text FROM tweets), {_KEPT}
SELECT id, tokens FROM tok
"""

_MESSAGES = "m AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM tweets WHERE lang = 'en'))"
_STOP_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words())

TERM_FREQUENCY_SQL = f"""
WITH {_MESSAGES}, {_KEPT.replace("FROM word_list)", f"""FROM (
    SELECT term FROM word_list
    UNION ALL VALUES ('pseudotwitterreplacement'), ('linkwebsitereplacement'), ('retweetreplacement'))
    WHERE term NOT IN ({_STOP_WORDS}))""")}
SELECT id, term, count(*)::BIGINT AS tf
FROM (SELECT rid, id, unnest(tokens) AS term FROM tok) GROUP BY rid, id, term
"""

TFIDF_FEATURES_SQL = f"""
WITH {_MESSAGES}, {_KEPT},
tf AS (SELECT rid, id, term, count(*)::BIGINT AS tf FROM (SELECT rid, id, unnest(tokens) AS term FROM tok) GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM m)
SELECT id, term, sum(tf)::BIGINT AS tf,
       CASE WHEN df < 100 THEN 0.0 ELSE sum(tf) * ln((n.n + 1.0) / (df + 1.0)) END AS weight
FROM tf JOIN d USING (term), n GROUP BY id, term, df, n.n
"""

SCORE_TWEETS_SQL = f"""
WITH m AS (SELECT DISTINCT id, id AS rid, text FROM tweets WHERE lang = 'en'), {_SCORED}
SELECT id, margin, prediction FROM scored
"""

SENTIMENT_BY_AUTHOR_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS rid, text, "user".id AS author_id
           FROM (SELECT DISTINCT * FROM tweets WHERE lang = 'en')), {_SCORED}
SELECT author_id, count(*)::BIGINT AS messages, sum(prediction)::BIGINT AS positive,
       sum(prediction) / count(*) AS share
FROM scored GROUP BY author_id
"""

DAILY_SENTIMENT_COUNTS_SQL = f"""
WITH m AS (SELECT row_number() OVER () AS rid, text, {_DAY} AS day FROM tweets WHERE lang = 'en'), {_SCORED}
SELECT day, count(*) FILTER (WHERE prediction = 0)::BIGINT AS neg,
       count(*) FILTER (WHERE prediction = 1)::BIGINT AS pos
FROM scored GROUP BY day
"""

MENTION_GRAPH_SQL = """
WITH rows AS (SELECT "user".id AS author_id, id,
                     coalesce(list_transform(entities.user_mentions, lambda x: x.id), []) AS ids
              FROM tweets WHERE "user".id IS NOT NULL)
SELECT author_id, flatten(list(ids ORDER BY id)) AS mentioned FROM rows GROUP BY author_id
"""

MENTION_EDGES_SQL = """
WITH r AS (SELECT "user".id AS src, id AS message_id, list_transform(entities.user_mentions, lambda x: x.id) AS ids
           FROM tweets WHERE "user".id IS NOT NULL),
u AS (SELECT src, message_id, unnest(ids) AS dst, generate_subscripts(ids, 1) - 1 AS pos FROM r)
SELECT src, message_id, pos::INTEGER AS pos, dst FROM u WHERE dst IS NOT NULL
"""

MENTION_NODES_SQL = """
WITH ids AS (SELECT "user".id AS node_id, true AS a FROM tweets
             UNION ALL
             SELECT unnest(list_transform(entities.user_mentions, lambda x: x.id)), false FROM tweets)
SELECT node_id, bool_or(a) AS is_author FROM ids WHERE node_id IS NOT NULL GROUP BY node_id
"""

MENTION_GRAPH_SIZE_SQL = """
WITH ids AS (SELECT "user".id AS node_id FROM tweets
             UNION ALL
             SELECT unnest(list_transform(entities.user_mentions, lambda x: x.id)) FROM tweets)
SELECT (SELECT count(DISTINCT "user".id) FROM tweets)::BIGINT AS emitters,
       count(DISTINCT node_id)::BIGINT AS nodes
FROM ids
"""

MENTION_TRIANGLES_SQL = """
WITH m AS (SELECT "user".id AS a, unnest(list_transform(entities.user_mentions, lambda x: x.id)) AS b FROM tweets),
nodes AS (SELECT "user".id AS n FROM tweets UNION SELECT b FROM m),
e AS (SELECT a, b FROM m WHERE a <> b UNION SELECT b, a FROM m WHERE a <> b),
d AS (SELECT a AS n, count(*) AS k FROM e GROUP BY a),
t AS (SELECT x.a AS n, count(*) AS t FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT n AS node_id, coalesce(k, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN k > 1 THEN coalesce(t, 0) / (k * (k - 1) / 2) ELSE 0.0 END AS clustering
FROM nodes LEFT JOIN d USING (n) LEFT JOIN t USING (n) WHERE n IS NOT NULL
"""
