"""Score texts for toxicity after undoing disguised spelling.

Disguise is read as noise on a channel. A disguised word becomes a lattice:
a sign or digit may stand for letters, a repeated letter may be one too
many, a gap inside spaced-out letters may be no gap. A Viterbi search finds
the likeliest spelling under a letter-trigram model counted over all texts.

The restored text is scored by words and word beginnings that labelled
texts mark as toxic. Their share of toxic texts is the chance that one of
them makes a text toxic, and chances combine as independent ones do.

Null and empty texts score 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.texts import text_struct

#: Letters of the trigram model, which disguised words are restored to; all others are 0 in it.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
#: What digits and signs may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
THRESHOLD = 0.7
#: Labelled texts that the classifier learns from.
TRAINING_TEXTS = 20_000

_N = 64
_CODE = {c: i for i, c in enumerate(LETTERS, 1)}
_CODES = np.array([_CODE.get(chr(i), 0) for i in range(0x200)], dtype=np.int64)
_SIGNS = "".join(map(re.escape, LOOKALIKES))
_HAS_SIGN = re.compile(f"[{_SIGNS}]").search
# a word with a sign inside or before it, or with a single one behind it
_SIGNED = re.compile(rf"(?<![{LETTERS}{_SIGNS}])(?=[{LETTERS}]*[{_SIGNS}]+[{LETTERS}]|[{LETTERS}]+[{_SIGNS}](?![{_SIGNS}]))"
                     rf"[{LETTERS}{_SIGNS}]+")
_REPEATED = re.compile(rf"[{LETTERS}]*([{LETTERS}])\1\1[{LETTERS}]*")
_HAS_REPEAT = re.compile(rf"([{LETTERS}])\1\1").search
_SPACED = re.compile(rf"(?<![{LETTERS}])(?:[{LETTERS}{_SIGNS}][ ._*-]){{3,}}[{LETTERS}{_SIGNS}](?![{LETTERS}])")
_MAY_BE_SPACED = re.compile(r"[ ._*-][^ ][ ._*-][^ ][ ._*-]").search
_WORD = re.compile(r"[^\W\d_]{3,}").findall  # of any script


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(trigram, n) over all texts of ``docs``, trigrams as numbers below 64 ** 3."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_N ** 3, dtype=np.int64)
        for frame in frames:
            for start in range(0, len(frame), 200):
                text = "\n".join(frame["text"].iloc[start:start + 200])
                for i in range(0, len(text), 1_000_000):
                    points = np.frombuffer(text[i:i + 1_000_002].lower().encode("utf-32-le"), dtype=np.uint32)
                    codes = _CODES[np.minimum(points, len(_CODES) - 1)]
                    total += np.bincount((codes[:-2] * _N + codes[1:-1]) * _N + codes[2:], minlength=_N ** 3)
        seen = np.nonzero(total)[0]
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    return (docs.where("text is not null").select("text").mapInPandas(count, "trigram int, n bigint")
            .groupBy("trigram").agg(F.sum("n").alias("n")))


class Restorer:
    """Replace disguised words by their likeliest spelling."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(_N, _N, _N) + 0.1
        self.cost = (-np.log(table / table.sum(axis=2, keepdims=True))).tolist()
        self.known: dict[str, str] = {}

    def restore(self, text: str) -> str:
        text = text.lower()
        if _MAY_BE_SPACED(text):
            text = _SPACED.sub(lambda m: self._decoded(m[0], True), text)
        if _HAS_SIGN(text):
            text = _SIGNED.sub(lambda m: self._decoded(m[0], False), text)
        if _HAS_REPEAT(text):
            text = _REPEATED.sub(lambda m: self._decoded(m[0], False), text)
        return text

    def _decoded(self, noisy: str, spaced: bool) -> str:
        if len(noisy) > 200:  # long runs hardly ever come again
            return self._viterbi(self._lattice(noisy, spaced))
        found = self.known.get(noisy)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[noisy] = self._viterbi(self._lattice(noisy, spaced))
        return found

    @staticmethod
    def _lattice(noisy: str, spaced: bool) -> list[list[tuple[str, float]]]:
        """For each character, the (letters, cost) it may stand for."""
        out, before = [], ""
        for char in noisy:
            if char in LOOKALIKES:
                options = [(x, 1.0) for x in LOOKALIKES[char]] + [(" ", 6.0)]
            elif char in _CODE:
                options = [(char, 0.0)]
            else:
                options = [("", 0.5), (" ", 0.5)] if spaced else [(" ", 0.0)]
            if char == before:
                options = [*options, ("", 2.0)]
            out.append(options)
            before = char
        return out

    def _viterbi(self, lattice: list[list[tuple[str, float]]]) -> str:
        best = {(0, 0): (0.0, None)}  # cost, and the letters up to here as a chain (letter, those before)
        for options in [*lattice, [(" ", 0.0)]]:
            then: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, chain) in best.items():
                for letter, extra in options:
                    if letter:
                        c = _CODE.get(letter, 0)
                        state, total = (b, c), cost + extra + self.cost[a][b][c]
                    else:
                        state, total = (a, b), cost + extra
                    if state not in then or total < then[state][0]:
                        then[state] = total, (letter, chain) if letter else chain
            best = then
        chain, letters = min(best.values(), key=lambda found: found[0])[1][1], []  # without the closing blank
        while chain:
            letters.append(chain[0])
            chain = chain[1]
        return "".join(reversed(letters))


def terms_of(text: str) -> set[str]:
    """The words of a restored text and their first letters (``stem*``)."""
    words = set(_WORD(text))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) > n} for n in (4, 5)))


class ToxicityModel:
    """A restorer and the chance that each toxic term makes a text toxic."""

    def __init__(self, restorer: Restorer, chances: dict[str, float]):
        self.restorer = restorer
        self.chances = chances

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for term, chance in self.chances.items():
            finder.add_word(term.rstrip("*"), (term, chance))
            if term.endswith("*") and term[:-1] in self.chances:  # both the word and what begins with it
                finder.add_word(term[:-1], (term, max(chance, self.chances[term[:-1]])))
        finder.make_automaton()
        return finder

    def __getstate__(self) -> dict:
        return {"restorer": self.restorer, "chances": self.chances}

    def score(self, text: str) -> float:
        """The chance that any toxic word of the text makes it toxic; each
        word counts once, by its most telling term."""
        if not self.chances:
            return 0.0
        text = self.restorer.restore(text)
        words: dict[str, float] = {}
        for last, (term, chance) in self._finder.iter(text):
            start, end = last + 2 - len(term) if term.endswith("*") else last + 1 - len(term), last + 1
            if start and text[start - 1].isalpha():
                continue
            inside = end < len(text) and text[end].isalpha()
            if inside and not term.endswith("*"):
                continue
            while end < len(text) and text[end].isalpha():
                end += 1
            word = text[start:end]
            words[word] = max(words.get(word, 0.0), chance)
        clean = 1.0
        for chance in words.values():
            clean *= 1.0 - chance
        return 1.0 - clean


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count letters over all ``docs`` and learn toxic terms from at most
    ``TRAINING_TEXTS`` of those that ``labels`` (doc_id, toxic) covers.

    A term is kept if it is likelier in toxic texts than the number of terms
    tried can explain by chance.
    """
    counts = np.zeros(_N ** 3)
    for trigram, n in trigram_counts(docs).collect():  # at most 64 ** 3 rows
        counts[trigram] = n
    restorer = Restorer(counts)
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean, texts = Counter(), Counter(), [0, 0]
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                (toxic if label else clean).update(terms_of(restorer.restore(text)))
                texts[bool(label)] += 1
        terms = ["", *(toxic.keys() | clean.keys())]  # the empty term counts texts
        yield pd.DataFrame({"term": terms, "toxic": [texts[1], *map(toxic.__getitem__, terms[1:])],
                            "clean": [texts[0], *map(clean.__getitem__, terms[1:])]})

    found = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .dropDuplicates(["text"])  # the words of one much copied text would look telling
             .select("text", "toxic").mapInPandas(count, "term string, toxic bigint, clean bigint")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint())
    texts = found.where("term = ''").first()
    if texts is None or not texts["toxic"] or not texts["clean"]:
        return ToxicityModel(restorer, {})
    rate = texts["toxic"] / (texts["toxic"] + texts["clean"])
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # log-likelihood gain of the term's own share of toxic texts over the overall rate
    gain = (F.col("toxic") * F.log(share / rate)
            + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    tried = found.where("toxic + clean > 1").count()
    terms = (found.where((F.col("term") != "") & (share > 0.8) & (gain > math.log(tried + 1)))
             .select("term", ((F.col("toxic") + 0.5) / (F.col("toxic") + F.col("clean") + 1)).alias("chance")))
    return ToxicityModel(restorer, dict(map(tuple, terms.collect())))  # no more than the training texts hold


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    shared = spark.sparkContext.broadcast(model)  # a few megabytes whatever the corpus
    return text_struct(lambda text: (shared.value.score(text),), "score double")["score"]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``."""
    return (docs.select("doc_id", _score_column(docs.sparkSession, model).alias("score"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    return docs.where(_score_column(docs.sparkSession, model) < THRESHOLD)
