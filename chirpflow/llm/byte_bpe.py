"""Byte-level BPE encoding and decoding from a file of token ranks.

Text is split by the vocabulary's pattern and each piece is merged on its
own. A segment tree over a piece's byte positions holds, for every live
position, the rank of the pair that starts there; its root is the leftmost
pair of the lowest rank. A merge changes three leaves (the merged position,
its left neighbour and the position that died), each a logarithmic update.
Trees of many pieces are kept side by side in one array, so one numpy call
moves all of them a step. Pieces met before come from a bounded cache.

Token ids travel as packed little-endian unsigned 32-bit integers, the form
in which token files are usually stored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of Latin letters, digits and signs below U+0250, in
# the standard module, which is half as fast again. Superscripts and fractions
# are numbers to the pattern but not to "\\d", so texts with them don't take it.
_NOT_LATIN = re.compile(r"[^\x00-\u024f]|[\xb2\xb3\xb9\xbc-\xbe]").search
_LATIN_SPLIT = re.compile(
    r" ?[^\W\d_]+| ?\d+|'(?:s|t|re|ve|m|ll|d)| ?(?:[^\w\t-\r \x85\xa0]|_)+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+").findall

CACHED_PIECES = 200_000
CHARS_AT_ONCE = 500_000
CELLS_AT_ONCE = 1 << 17
_NONE = np.int64(2**62)


_SPLIT = regex.compile(SPLIT_PATTERN).findall


def split_text(text: str) -> list[str]:
    """The pieces that are merged separately."""
    return _SPLIT(text) if _NOT_LATIN(text) else _LATIN_SPLIT(text)


class BytePairCodec:
    """Encode and decode by ``ranks``: token bytes to rank, ranks being ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.cache: dict[str, bytes] = {}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted pairs of ids that merge, and the ranks of what they become."""
        ranks = self.ranks
        pairs = np.array([(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                          for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks] + [(2**63 - 1, -1)],
                         dtype=np.int64)
        pairs = pairs[np.argsort(pairs[:, 0])]
        return np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text."""
        out, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE:
                out += self._encode_slice(part)
                part, size = [], 0
        return out + self._encode_slice(part)

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))

    def _encode_slice(self, texts: list[str]) -> list[bytes]:
        split = [split_text(t) for t in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list(set().union(*split).difference(self.cache))
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            raw = piece.encode()
            rank = self.ranks.get(raw)
            if rank is not None:  # a piece that is a token needs no merges
                self.cache[piece] = rank.to_bytes(4, "little")
            else:
                by_size.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for bits, pieces in by_size.items():
            step = max(1, CELLS_AT_ONCE >> bits)
            for i in range(0, len(pieces), step):
                part = pieces[i:i + step]
                merged = self._merge([raw for _, raw in part], 1 << bits)
                self.cache.update(zip((p for p, _ in part), merged))
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        known, ranks = self._pairs
        keys = left << 32 | right
        at = np.searchsorted(known, keys)
        return np.where(known[at] == keys, ranks[at], -1)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes (a power of two) side by side.

        Row r holds piece r. ids, after and before have a spare last column
        that stands for "no neighbour".
        """
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        flat = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        live = np.arange(width) < lengths[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width][live] = self.byte_ids[flat]
        columns = np.arange(width + 1)
        after = np.where(columns + 1 < lengths[:, None], columns + 1, width)
        before = np.where(columns > 0, columns - 1, width) + np.zeros((n, 1), dtype=np.int64)

        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)
        first = ids[:, :width]
        has_pair = live & (after[:, :width] < width)
        ranks = self._pair_ranks(first[has_pair], np.roll(first, -1, axis=1)[has_pair])
        leaves = np.full((n, width), _NONE, dtype=np.int64)
        leaves[has_pair] = np.where(ranks >= 0, ranks << 32 | np.nonzero(has_pair)[1], _NONE)
        tree[:, width:] = leaves
        level = width
        while level > 1:  # rank above position: the minimum is the leftmost lowest rank
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])

        rows = np.nonzero(tree[:, 1] < _NONE)[0]
        while len(rows):
            best = tree[rows, 1]
            at = best & 0xFFFFFFFF
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at] = best >> 32
            ids[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            changed, each = np.concatenate([previous, at, gone]), np.tile(rows, 3)
            left, right = ids[each, changed], ids[each, after[each, changed]]
            right = np.where(after[each, changed] == width, -1, right)
            ok = (left >= 0) & (right >= 0) & (changed < width)
            value = np.full(len(each), _NONE, dtype=np.int64)
            rank = self._pair_ranks(left[ok], right[ok])
            value[ok] = np.where(rank >= 0, rank << 32 | changed[ok], _NONE)
            inside = changed < width
            each, node = each[inside], changed[inside] + width
            tree[each, node] = value[inside]
            while node[0] > 1:
                node = node >> 1
                tree[each, node] = np.minimum(tree[each, 2 * node], tree[each, 2 * node + 1])
            rows = rows[tree[rows, 1] < _NONE]
        kept = ids[:, :width] >= 0
        packed = ids[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Parse a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _codec(data: bytes) -> BytePairCodec:
    return BytePairCodec(read_ranks(data))


class TokenColumns:
    """Column functions that encode and decode with one vocabulary.

    ``path`` is a rank file the driver can read; its bytes (under 1 MB for
    50,000 tokens) are broadcast, so executors need no copy of the file.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self._data = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Packed ids of a text column; a null or empty text gives no ids."""
        data = self._data

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(_codec(data.value).encode(texts), dtype=object)

        return encode(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for."""
        data = self._data

        @F.pandas_udf("binary")
        def decode(packed: pd.Series) -> pd.Series:
            return packed.map(_codec(data.value).decode)

        return decode(F.coalesce(ids, F.lit(b"")))


def token_count(ids: Column) -> Column:
    """Number of packed ids."""
    return (F.length(ids) / 4).cast("long")


def default_rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
