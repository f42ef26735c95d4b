"""Corpus preparation for word embeddings: sentences, context windows,
skip-gram pairs, positional contexts and Word2Vec training.

A corpus file is one row holding its whole text, so windows over a file or
a sentence are array expressions on that row: no shuffle is needed to find
a word's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions.text import long_words, sentence_pieces, words
from chirpflow.operators.common import MAX_BROADCAST_ROWS, dense_index


def sentences(files: DataFrame, id_col: str = "file_id", text_col: str = "value", tasks: int = 1) -> DataFrame:
    """(file_id, sentence_no, tokens): every piece between full stops.

    Pieces are split into words where their file was read or, with more than
    one of ``tasks``, spread over so many."""
    pieces = files.select(id_col, F.posexplode(sentence_pieces(text_col)).alias("sentence_no", "piece"))
    if tasks > 1:
        pieces = pieces.repartition(tasks, id_col, "sentence_no")
    return (pieces.select(id_col, F.col("sentence_no").cast("int"),
                    F.coalesce(words("piece"), F.array().cast("array<string>")).alias("tokens")))


def corpus_stats(files: DataFrame) -> DataFrame:
    """Per file: word occurrences, distinct words, sentences (pieces)."""
    w = words("value")
    return files.select("file_id", F.size(w).cast("long").alias("words"),
                        F.size(F.array_distinct(w)).cast("long").alias("distinct_words"),
                        F.size(sentence_pieces("value")).cast("long").alias("sentences"))


def _positions(arr: str, lo, hi):
    """0-based positions lo..hi of an array (empty when hi < lo; Spark's
    ``sequence`` would count down)."""
    return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def context_windows(sents: DataFrame, window: int = 2) -> DataFrame:
    """(file_id, sentence_no, pos, centre, context): every word with the
    words up to ``window`` places before and after it inside its sentence,
    minus every word equal to it (near sentence ends the window is
    shorter). Windows are built by one array transform per sentence, so
    work stays linear in the sentence length."""
    n = F.size("tokens")

    def window_of(p):
        start = F.greatest(p - window, F.lit(0))
        end = F.least(p + window, n - 1)
        centre = F.get(F.col("tokens"), p)
        ctx = F.filter(F.slice("tokens", start + 1, end - start + 1), lambda x: x != centre)
        return F.struct(p.alias("pos"), centre.alias("centre"), ctx.alias("context"))

    windows = F.transform(_positions("tokens", F.lit(0), n - 1), window_of)
    return (sents.select("file_id", "sentence_no", F.explode(windows).alias("w"))
            .select("file_id", "sentence_no", F.col("w.pos").cast("int").alias("pos"),
                    F.col("w.centre").alias("centre"), F.col("w.context").alias("context")))


def skipgram_pairs(sents: DataFrame, window: int = 2) -> DataFrame:
    """(file_id, sentence_no, pos, centre, context) for full windows: only
    words whose context window keeps exactly 2 * ``window`` words emit
    pairs, one per context word (repeats kept)."""
    full = context_windows(sents, window).where(F.size("context") == 2 * window)
    return full.select("file_id", "sentence_no", "pos", "centre",
                       F.explode("context").alias("context"))


def positional_context(files: DataFrame, first: int = 3) -> DataFrame:
    """Long words with their two neighbours on each side, from ``first``.

    The rows are built by one transform over each file's word array and
    then exploded, so a long file costs linear, not quadratic, work."""
    lw = files.select("file_id", long_words("value").alias("w"))
    n = F.size("w")
    w = F.col("w")
    rows = F.transform(_positions("w", F.lit(first), n - 3), lambda i: F.struct(
        i.alias("pos"), F.get(w, i).alias("centre"), F.get(w, i - 2).alias("m2"),
        F.get(w, i - 1).alias("m1"), F.get(w, i + 1).alias("p1"), F.get(w, i + 2).alias("p2")))
    return (lw.select("file_id", F.explode(rows).alias("r"))
            .select("file_id", F.col("r.pos").cast("int").alias("pos"), "r.centre", "r.m2", "r.m1",
                    "r.p1", "r.p2"))


def one_hot_context(files: DataFrame) -> DataFrame:
    """Positional contexts as vocabulary indices (one-hot positions).

    With a vocabulary small enough to broadcast (checked), the five slots
    are looked up by broadcast joins without any shuffle. A larger one is
    joined once in long form (one row per slot) and the slots regrouped,
    so the context table is shuffled once rather than five times.
    """
    slots = ("centre", "m2", "m1", "p1", "p2")
    ctx = positional_context(files)
    vocab = dense_index(files.select(F.explode(long_words("value")).alias("term")), "term").checkpoint()
    size = vocab.count()
    if size <= MAX_BROADCAST_ROWS:
        out = ctx
        for c in slots:
            out = out.join(F.broadcast(vocab.select(F.col("term").alias(c), F.col("idx").alias(f"{c}_idx"))),
                           c, "left")
    else:
        long = ctx.select("file_id", "pos", F.explode(F.array(*[
            F.struct(F.lit(c).alias("slot"), F.col(c).alias("term")) for c in slots])).alias("s"))
        looked = long.select("file_id", "pos", "s.slot", "s.term").join(vocab, "term", "left")
        out = looked.groupBy("file_id", "pos").pivot("slot", list(slots)).agg(F.first("idx")) \
            .select("file_id", "pos", *[F.col(c).alias(f"{c}_idx") for c in slots])
    return out.select("file_id", "pos", "centre_idx", "m2_idx", "m1_idx", "p1_idx", "p2_idx",
                      F.lit(size).cast("int").alias("vocab_size"))


def context_vectors(one_hot: DataFrame) -> DataFrame:
    """One-hot vectors of the centre and of the four neighbours joined into
    one vector (sparse, 4 x vocab_size wide), from ``one_hot_context`` rows."""
    size = one_hot.select("vocab_size").first()
    size = size[0] if size else 0
    names = ["centre_idx", "m2_idx", "m1_idx", "p1_idx", "p2_idx"]
    enc = OneHotEncoder(inputCols=names, outputCols=[f"{c}_vec" for c in names], dropLast=False)
    # Fit on a frame that holds every index so each vector has full width.
    spark = one_hot.sparkSession
    full = spark.range(size).select(*[F.col("id").cast("double").alias(c) for c in names])
    model = enc.fit(full)
    vecs = model.transform(one_hot.select("file_id", "pos", *[F.col(c).cast("double") for c in names]))
    assembled = VectorAssembler(inputCols=[f"{c}_vec" for c in names[1:]], outputCol="context")
    return assembled.transform(vecs).select("file_id", "pos", F.col("centre_idx_vec").alias("centre"),
                                            "context")


# Training tokens per Word2Vec partition: shards train in parallel and are
# averaged after each pass. A shard has to be a fair sample of the language by
# itself; beyond that a larger one only takes longer.
TOKENS_PER_PARTITION = 500_000

# Characters per task that splits text into words for training. Compressed text
# is small, so a table of much text can still be read by a single task.
CHARS_PER_TASK = 4_000_000


def training_sentences(files: DataFrame) -> DataFrame:
    """``sentences`` of (file_id, value), split by more tasks the more text there is."""
    chars = files.agg(F.sum(F.length("value"))).first()[0] or 0
    return sentences(files, tasks=-(-chars // CHARS_PER_TASK))


def train_word_vectors(sents: DataFrame, dim: int = 10, window: int = 2, min_count: int = 1,
                       max_iter: int = 25, partitions: int | None = None, seed: int = 42) -> DataFrame:
    """(word, vector array<float>) from skip-gram Word2Vec on sentences.

    Unless given, the number of training partitions grows with the corpus
    (one per ``TOKENS_PER_PARTITION`` tokens), so a large corpus trains in
    parallel shards while a small one keeps a single, exact pass.
    """
    tokens, longest = (n or 0 for n in sents.agg(F.sum(F.size("tokens")), F.max(F.size("tokens"))).first())
    if partitions is None:
        partitions = max(1, -(-tokens // TOKENS_PER_PARTITION))
    model = Word2Vec(vectorSize=dim, windowSize=window, minCount=min_count, maxIter=max_iter,
                     numPartitions=partitions, seed=seed, inputCol="tokens",
                     maxSentenceLength=max(1, longest), outputCol="_v").fit(sents.select("tokens"))
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def nearest_words(vectors: DataFrame, most: int = 10, block_words: int = 4096) -> DataFrame:
    """(word, rank, neighbour, similarity): the ``most`` most similar other
    words of each word of ``vectors`` (word, vector), by cosine, then by word.

    Words lie in blocks. A task takes one block past all the others and keeps
    the best so far of each of its words, so no table of pairs arises.
    """
    spark = vectors.sparkSession
    blocks = max(1, -(-vectors.count() // block_words))
    packed = (vectors.groupBy(F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("word", "vector")).alias("m"))
              .select("block", F.col("m.word").alias("words"), F.flatten("m.vector").alias("vectors")).checkpoint())
    own = packed.select(F.col("block").alias("own"), F.col("words").alias("own_words"), F.col("vectors").alias("own_vectors"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    tasks = max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def unit(words, values) -> np.ndarray:
        x = np.asarray(values, dtype=np.float64).reshape(len(words), -1)
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)

    def ranked(best: list[list[tuple[float, str]]], words) -> pd.DataFrame:
        return pd.DataFrame([(w, i + 1, other, -s) for w, found in zip(words, best) for i, (s, other) in enumerate(found)],
                            columns=["word", "rank", "neighbour", "similarity"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, words, best = None, [], []
        for frame in frames:
            for row in frame.itertuples():
                if row.own != block:
                    yield ranked(best, words)
                    block, words, best = row.own, row.own_words, [[] for _ in row.own_words]
                near = np.clip(unit(words, row.own_vectors) @ unit(row.words, row.vectors).T, -1, 1)
                # everything at least as close as the last that can be among the best, ties included
                last = np.partition(near, max(0, near.shape[1] - most - 1), axis=1)[:, max(0, near.shape[1] - most - 1)]
                for i, (scores, least) in enumerate(zip(near, last)):
                    found = [(-float(scores[j]), row.words[j]) for j in np.nonzero(scores >= least)[0] if row.words[j] != words[i]]
                    best[i] = sorted(best[i] + found)[:most]
        yield ranked(best, words)

    pairs = own.join(packed, "block").repartition(tasks, "own").sortWithinPartitions("own")
    return pairs.mapInPandas(search, "word string, rank int, neighbour string, similarity double")


def similar_words(texts: DataFrame, most: int = 10) -> DataFrame:
    """The most similar words of every word of ``texts`` (file_id, value), by
    skip-gram vectors learned from them."""
    return nearest_words(train_word_vectors(training_sentences(texts)).checkpoint(), most)
