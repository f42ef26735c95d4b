"""Stop list, feature vocabulary and word-list lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions.text import PLACEHOLDERS, long_words, message_tokens
from chirpflow.operators.common import collect_bounded, dense_index

# Spark ML's default English stop words (StopWordsRemover's "english" list),
# in its own order, so expected-result SQL can use them without a JVM.
SPARK_ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own same
so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd
you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've
isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's
when's where's who's why's would
""".split())

# Negations and direction words that carry sentiment, kept out of the stop list.
KEPT_STOP_WORDS = ("no", "not", "up", "off", "down", "yes")


def stop_words() -> list[str]:
    """Spark's standard English stop words minus the kept sentiment words."""
    return sorted(set(SPARK_ENGLISH_STOP_WORDS) - set(KEPT_STOP_WORDS))


def stop_words_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(w,) for w in stop_words()], "term string")


def known_terms(word_list: DataFrame) -> list[str]:
    """Distinct word-list terms, exact (untrimmed), for token filtering."""
    return [r.term for r in collect_bounded(word_list.select("term").distinct())]


def feature_vocabulary(word_list: DataFrame) -> DataFrame:
    """(term, idx): distinct terms plus the three placeholders, minus stop
    words, numbered from 0 in code-point order."""
    spark = word_list.sparkSession
    placeholders = spark.createDataFrame([(p,) for p in PLACEHOLDERS], "term string")
    terms = (word_list.select("term").unionByName(placeholders)
             .join(F.broadcast(stop_words_frame(spark)), "term", "left_anti"))
    return dense_index(terms, "term")


def count_words(rows: DataFrame, words: Column, n_rows: str) -> DataFrame:
    """(word, n, ``n_rows``): occurrences of each word of the array column
    ``words`` and the rows that hold it. Each row's words are sorted, so that a
    word's first place in a row is seen from its neighbour."""
    return (rows.select(F.array_sort(words).alias("w"))
            .selectExpr("explode(transform(w, (x, i) -> struct(x as word, i = 0 or get(w, i - 1) != x as first))) as e")
            .groupBy("e.word").agg(F.count(F.lit(1)).alias("n"), F.count_if("e.first").alias(n_rows)))


def comment_vocabulary(comments: DataFrame, text: str = "Text") -> DataFrame:
    """(word, idx, n, comments): long words of a comment column, numbered from
    0 in code-point order, with occurrences and comments holding them."""
    counted = count_words(comments, long_words(text), "comments").checkpoint()
    return counted.join(dense_index(counted, "word"), "word").select("word", "idx", "n", "comments")


def unknown_words(messages: DataFrame, known: DataFrame) -> DataFrame:
    """(word, n, messages): words of English messages that are neither in
    ``known`` (term) nor a placeholder."""
    counted = count_words(messages.where("lang = 'en'"), message_tokens("text"), "messages")
    return (counted.where(~F.col("word").isin(*PLACEHOLDERS))
            .join(known.select(F.col("term").alias("word")), "word", "left_anti"))
