"""Quality rules run as a short-circuit cascade.

Each rule rejects a text by one property. A rule's cost and the share of
texts it rejects are measured on a sample; rules then run in order of
rejections per second, and a rejected text meets no further rule. The order
decides the work only: whatever it is, the same texts are kept.

Words are runs without ASCII white space. Null and empty texts have no words
and are rejected for being short.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import text_struct

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: About how many texts costs and rejections are measured on.
SAMPLE_TEXTS = 300

Rule = Callable[[str], bool]


def word_count(text: str) -> int:
    return len(text.encode().split())


def word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, " \t\n\v\f\r"))


def symbol_count(text: str) -> int:
    return sum(map(text.count, SYMBOLS))


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(text: str) -> int:
    """Words inside a window of three that occurs more than once."""
    words = text.encode().split()
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0  # words before `end` are counted
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def too_short(text: str) -> bool:
    return word_count(text) < MIN_WORDS


def repetitive(text: str) -> bool:
    return 100 * repeated_words(text) > MAX_REPEATED_PERCENT * word_count(text)


def full_of_symbols(text: str) -> bool:
    return 4 * symbol_count(text) > word_count(text)


def shouting(text: str) -> bool:
    """Exclamation marks at every other word, or capitals for most letters."""
    return 2 * text.count("!") > word_count(text) or 2 * sum(map(str.isupper, text)) > word_chars(text) > 0


def copied_lines(text: str) -> bool:
    lines = text.count("\n") + 1
    return lines >= 4 and 2 * duplicate_lines(text) > lines


BASE_RULES: tuple[Rule, ...] = (too_short, repetitive)
STYLE_RULES: tuple[Rule, ...] = (full_of_symbols, shouting, copied_lines)


def measured(rule: Rule, texts: list[str]) -> tuple[int, float]:
    """How many of ``texts`` a rule rejects, and in how many seconds."""
    start = time.perf_counter()
    rejected = sum(map(rule, texts))
    return rejected, time.perf_counter() - start


def by_gain(rules: tuple[Rule, ...], costs: list[tuple[int, float]]) -> tuple[Rule, ...]:
    """Rules by texts rejected per second, most first."""
    gains = [(rejected + 0.5) / (seconds + 1e-9) for rejected, seconds in costs]
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gains[i]))


def cheapest_first(rules: tuple[Rule, ...], docs: DataFrame) -> tuple[Rule, ...]:
    """Order rules by what they reject per second of about ``SAMPLE_TEXTS``
    documents, picked by a hash of their id and measured where they are read."""
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].to_list()
            yield pd.DataFrame([(i, *measured(rule, texts)) for i, rule in enumerate(rules)], columns=["rule", "rejected", "seconds"])

    every = max(1, docs.count() // SAMPLE_TEXTS)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select(F.coalesce("text", F.lit("")).alias("text"))
    costs = (picked.mapInPandas(measure, "rule int, rejected bigint, seconds double")
             .groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect())
    found = {row[0]: (row[1], row[2]) for row in costs}
    return by_gain(rules, [found.get(i, (0, 1.0)) for i in range(len(rules))])


def passes(text: str, cascade: tuple[Rule, ...]) -> bool:
    return not any(rule(text) for rule in cascade)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns."""
    cascade = cheapest_first(rules, docs)
    verdict = text_struct(lambda text: (passes(text, cascade),), "kept boolean")
    return docs.where(verdict["kept"])


METRICS_SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                  "n_repeat_words bigint, base_failed boolean, kept boolean")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its metrics, whether it is too short or
    repetitive (``base_failed``), and whether all rules keep it."""
    cascade = cheapest_first(STYLE_RULES, docs)

    def describe(text: str) -> tuple:
        words, repeated = word_count(text), repeated_words(text)
        failed = words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * words
        return (words, word_chars(text), symbol_count(text), duplicate_lines(text), repeated, failed,
                not failed and passes(text, cascade))

    return docs.select("doc_id", text_struct(describe, METRICS_SCHEMA).alias("m")).select("doc_id", "m.*")
