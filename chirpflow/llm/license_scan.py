"""Find licence statements by an exact containment join with templates.

A block is any run of words half as long again as the template (at least
``BLOCK_WORDS``), wherever it starts. It matches if it holds enough of the
template's tokens (``CONTAINMENT``) and the words that set the licence apart
from its relatives. A template's tokens are ordered by how often they occur
in the corpus, rarest first, and three filters spare most of the work:

* length: a text with fewer of the tokens than a match needs has none;
* prefix: a matching block holds one of the first few tokens, so only the
  words around those are looked at;
* position: if a block's rarest token stands late in the order, only the
  tokens behind it can match, and the text must hold enough of those.

Over what is left a block slides word by word. Phrases, whose words must
stand next to each other, are found from their rarest word. The notices
of the lesser and the Affero GPL hold the words of the GPL's, so they get
both labels.

Words are runs of digits, letters and characters above ASCII; A-Z count as
lower case. Null and empty texts have no words and no labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.texts import text_struct

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GNU = ("this {what} is free software you can redistribute it and or modify it under the terms of the gnu {kind} public license "
        "as published by the free software foundation either version {version} of the license or at your option any later version")
#: Usual notices with their label and the words that a match must hold,
#: found with other words left out or put in.
TEMPLATES = {
    "released under the mit license": ("mit", ""),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", ""),
    "licensed under the apache license version 2 0": ("apache-2", ""),
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
    "you may obtain a copy of the license at": ("apache-2", "apache"),
    "licensed under cc by nc 4 0": ("cc-by-nc", ""),
    "creative commons attribution noncommercial 4 0 international": ("cc-by-nc", "noncommercial"),
    "creative commons attribution sharealike 4 0 international": ("cc-by-sa", "sharealike"),
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": ("cc0", ""),
    "this work is licensed under the gnu general public license version 3": ("gpl-3", ""),
    _GNU.format(what="program", kind="general", version="3"): ("gpl-3", "general 3"),
    _GNU.format(what="program", kind="general", version="2"): ("gpl-2", "general 2"),
    _GNU.format(what="library", kind="lesser general", version="3"): ("lgpl-3", "lesser 3"),
    _GNU.format(what="library", kind="lesser general", version="2 1"): ("lgpl-2.1", "lesser 2 1"),
    _GNU.format(what="program", kind="affero general", version="3"): ("agpl-3", "affero 3"),
    "this source code form is subject to the terms of the mozilla public license v 2 0": ("mpl-2", "mozilla"),
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0":
        ("epl-2", "eclipse"),
    "redistribution and use in source and binary forms with or without modification": ("bsd", ""),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": ("isc", "fee"),
    "distributed under the boost software license version 1 0": ("boost", "boost"),
    "this is free and unencumbered software released into the public domain": ("unlicense", "unencumbered"),
    "permission is granted to anyone to use this software for any purpose including commercial applications "
    "and to alter it and redistribute it freely": ("zlib", "alter"),
}
CONTAINMENT = 0.8
BLOCK_WORDS = 32

_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


class Template:
    """A notice's tokens, rarest first, and what a block must hold of them."""

    def __init__(self, text: str, label: str, required: str, rarity: Callable):
        words = text.encode().split()
        self.label = label
        self.ordered = sorted(set(words), key=rarity)
        self.tokens = frozenset(words)
        self.required = frozenset(required.encode().split())
        self.needed = -int(-CONTAINMENT * len(self.ordered) // 1)
        self.prefix = self.ordered[:len(self.ordered) - self.needed + 1]
        self.block = max(BLOCK_WORDS, len(words) * 3 // 2)

    def places(self, at: dict[bytes, list[int]], vocabulary: set[bytes]) -> list[int]:
        """Where a prefix token stands that can be the rarest of a match."""
        if not self.required <= vocabulary:
            return []
        left = sum(token in vocabulary for token in self.ordered)
        found = []
        for token in self.prefix:
            if left < self.needed:
                break
            if token in vocabulary:
                found += at[token]
                left -= 1
        return sorted(found)

    def most_shared(self, words: list[bytes], places: list[int]) -> int:
        """Most tokens in any matching block around ``places``, else 0."""
        return max((self._slide(words[start:end]) for start, end in self._around(places)), default=0)

    def _around(self, places: list[int]) -> Iterator[tuple[int, int]]:
        """(start, end) of the words that share a block with one of the
        sorted ``places``; stretches that overlap are one."""
        first = last = None
        for place in places:
            if last is not None and place - last >= 2 * self.block:
                yield max(0, first - self.block + 1), last + self.block
                first = place
            first, last = place if first is None else first, place
        if last is not None:
            yield max(0, first - self.block + 1), last + self.block

    def _slide(self, words: list[bytes]) -> int:
        if len(self.tokens.intersection(words)) < self.needed:
            return 0
        inside: dict[bytes, int] = {}
        most = 0
        for i, word in enumerate(words):
            if i >= self.block and (left := words[i - self.block]) in self.tokens:
                inside[left] -= 1
                if not inside[left]:
                    del inside[left]
            if word in self.tokens:
                inside[word] = inside.get(word, 0) + 1
                if len(inside) > most and len(inside) >= self.needed and self.required <= inside.keys():
                    most = len(inside)
        return most


class TemplateIndex:
    """Phrases and templates with their tokens ordered by ``frequency``."""

    def __init__(self, frequency: dict[bytes, int]):
        def rarity(token: bytes) -> tuple:
            return frequency.get(token, 0), token

        self.phrases = []
        for phrase, label in PHRASES.items():
            words = phrase.encode().split()
            place = min(range(len(words)), key=lambda i: rarity(words[i]))
            self.phrases.append((words, place, label))
        self.templates = [Template(text, *about, rarity) for text, about in TEMPLATES.items()]
        self.anchors = {words[place] for words, place, _ in self.phrases}.union(*(t.prefix for t in self.templates))

    def scan(self, text: str) -> tuple:
        words = words_of(text)
        vocabulary = set(words)
        if self.anchors.isdisjoint(vocabulary):
            return len(words), 0, None, None, "", "", 0.0
        at: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.anchors:
                at.setdefault(word, []).append(i)
        starts, labels = [], set()
        for phrase, place, label in self.phrases:
            found = [i - place for i in at.get(phrase[place], ())
                     if i >= place and words[i - place:i - place + len(phrase)] == phrase]
            starts += found
            labels |= {label} if found else set()
        base, score = ",".join(sorted(labels)), 1.0 if labels else 0.0
        for template in self.templates:
            shared = template.most_shared(words, template.places(at, vocabulary))
            if shared:
                labels.add(template.label)
                score = max(score, shared / len(template.tokens))
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), base,
                ",".join(sorted(labels)), score)


def template_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """How many documents hold each template or phrase token; as many rows
    as there are such tokens."""
    tokens = set(" ".join([*PHRASES, *TEMPLATES]).encode().split())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"].dropna():
                counts.update(tokens.intersection(words_of(text)))
        yield pd.DataFrame({"token": list(counts), "n": list(counts.values())}).astype({"n": "int64"})

    totals = docs.select("text").mapInPandas(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    return {bytes(row["token"]): row["n"] for row in totals.collect()}


SCAN_SCHEMA = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
               "labels string, score double")


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, words, places of phrases (number, first
    and last word), labels by phrases, all labels, and the largest share of
    a template found."""
    index = TemplateIndex(template_frequencies(docs))
    return docs.select("doc_id", text_struct(index.scan, SCAN_SCHEMA).alias("s")).select("doc_id", "s.*")
