"""Exact near-duplicate groups by Jaccard similarity of word shingles.

A text's tokens are its distinct shingles of ``width`` words. Tokens are
XOR-hashed into a parity sketch: a bit flips for every token that falls on
it, so bits in which two sketches differ come from tokens that only one text
has, and the Hamming distance never exceeds the symmetric difference.

Similar texts have a bounded symmetric difference d (set by the sizes of
their band), so of d + 1 slices of the sketch at least one is equal. Each
slice travels as the XOR of its tokens' 64-bit hashes: one join key per
slice. There are some more slices than that, and every text leaves out as many
of its commonest ones, which may hold nothing but a passage that many texts
quote. Texts that share a key are candidates, a short sketch drops
those too far apart, and the shingle sets decide.

Groups are formed in two steps, so a large group of near copies never
becomes all its pairs: first every text is compared with one leader among
those it shares keys with, with other leaders again as long as that joins many
more, then only texts of different groups that still share a key are compared
with each other. Near texts share many keys, so of keys with the same texts
only one is kept, and a pair arises at the lowest key of its texts.

Texts with the same shingle set are one node, named by a 64-bit hash of the
set, so exact copies cost one comparison at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.graph import component_labels
from chirpflow.session import new_run_dir

#: Largest list of ids sent to every task; longer ones are joined by shuffling.
BROADCAST_IDS = 1_000_000

#: Bits of the smallest sketch, and the columns that hold one folded to that size.
SKETCH_BITS = 512
_FOLDED = [f"fold{i}" for i in range(SKETCH_BITS // 64)]
#: How many of its keys a text brings along to tell whether it has met another already.
LOWEST_KEYS = 16
#: Comparing so many pairs of short sketches takes less than looking for another leader for one row.
PAIRS_PER_ROW = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Counters that all tokens share; how common a token is only orders slices, so collisions do no harm.
COUNTERS = 1 << 18


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z count as lower case; words are runs without ASCII white space. A
    text with fewer words than ``width`` has one shingle, all its words;
    one without words has none.
    """
    words = text.encode().lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else [],
                        dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = len(h) - width + 1
    rolled = h[:n].copy()
    for i in range(1, width):
        rolled = rolled * _MIX + h[i:i + n]
    return np.unique(_mixed(rolled))


class SizeBands:
    """Bands of set sizes, with the number of sketch slices each needs.

    A band covers the sizes from ``2**k`` on up to the next power of two, so
    similar texts are in the same band or on both sides of a border. Pairs
    across a border have a key space of their own, with the sizes near it.
    """

    def __init__(self, percent: int):
        self.percent = percent

    def difference(self, total: int) -> int:
        """Largest symmetric difference of similar sets with at most ``total``
        tokens together: total - 2 i, where 100 i >= percent (total - i)."""
        return (100 - self.percent) * total // (100 + self.percent)

    @staticmethod
    def slices(difference: int) -> tuple[int, int]:
        """(slices, spare): enough that similar texts share spare + 1."""
        spare = difference // 5 + 2 if difference else 0
        return difference + 1 + spare, spare

    @lru_cache(maxsize=65536)
    def spaces(self, size: int) -> tuple[tuple[int, int, int], ...]:
        """(number, slices, spare) of the key spaces that a set of ``size``
        tokens belongs to."""
        band = size.bit_length() - 1
        largest = 2 ** (band + 1) - 1
        out = [(2 * band, *self.slices(self.difference(2 * largest)))]
        for border in (band, band + 1):
            edge = 2 ** border
            top = (edge - 1) * 100 // self.percent  # partner of the largest set below the edge
            if edge * self.percent <= 100 * size and size <= top:
                out.append((2 * border - 1, *self.slices(self.difference(edge - 1 + top))))
        return tuple(out)


def slice_keys(tokens: np.ndarray, bands: SizeBands, common: np.ndarray | None = None) -> np.ndarray:
    """Join keys of a set of sorted token hashes: one for each slice of each
    key space but the ``spare`` commonest, made of the XOR of the slice's tokens.

    A slice is as common as its rarest token (by the counters ``common``), and
    one without tokens is commoner than any other. As all texts order slices
    alike, what two texts leave out of their spare + 1 equal slices is the
    same end of them, so at least one stays in both.
    """
    keys = []
    common = np.zeros(len(tokens)) if common is None else common[tokens & np.uint64(len(common) - 1)]
    for space, slices, spare in bands.spaces(len(tokens)):
        # the high half of a hash picks the slice, so slices are runs of the sorted tokens
        place = ((tokens >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        starts = np.concatenate([[0], np.nonzero(place[1:] != place[:-1])[0] + 1])
        content = np.bitwise_xor.reduceat(tokens * _MIX, starts)
        which, most = place[starts], slices - spare
        if len(starts) > most:
            rarest = np.lexsort((content, np.minimum.reduceat(common, starts)))[:most]
            which, content = which[rarest], content[rarest]
        elif len(starts) < most:
            empty = np.setdiff1d(np.arange(slices, dtype=np.uint64), which)[:most - len(starts)]
            which, content = np.concatenate([which, empty]), np.concatenate([content, np.zeros_like(empty)])
        own = _mixed(np.array([space << 32 | slices], dtype=np.uint64))  # sets the key space apart
        keys.append(_mixed(content ^ _mixed(which + own)))
    return np.concatenate(keys)


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Parity of the tokens on each of at least twice as many bits, as words.

    The number of bits is a power of two; the two halves of a sketch XORed
    are the sketch of half the size.
    """
    bits = max(SKETCH_BITS, 1 << (2 * len(tokens) - 1).bit_length() if len(tokens) else 0)
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def token_counts(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents tokens occur, in ``COUNTERS`` shared counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                found = [shingle_hashes(t or "", width) for t in batch.column("text").slice(start, 2000).to_pylist()]
                total += np.bincount((np.concatenate(found) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_py(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    parts = docs.select("text").mapInArrow(count, "counts binary").repartition(4).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(r.counts, dtype=np.int64) for r in parts.collect()), np.zeros(COUNTERS, dtype=np.int64))


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, node, n_shingles, sketch words, keys) of every document."""
    bands, common = SizeBands(percent), token_counts(docs, width)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                nodes, sizes, sketches, keys = [], [], [], []
                for text in part.column("text").to_pylist():
                    tokens = shingle_hashes(text or "", width)
                    sizes.append(len(tokens))
                    nodes.append(xxhash.xxh3_64_intdigest(tokens.tobytes()))
                    sketches.append(parity_sketch(tokens))
                    keys.append(slice_keys(tokens, bands, common) if len(tokens) else tokens)
                offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                flat = np.concatenate(keys).view(np.int64)
                sketch_offsets = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)),
                     pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(sketch_offsets, np.concatenate(sketches)),
                     pa.ListArray.from_arrays(offsets, flat)],
                    ["doc_id", "node", "n_shingles", "sketch", "keys"])

    schema = "doc_id bigint, node bigint, n_shingles bigint, sketch array<bigint>, keys array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, schema)


def _may_be_close(percent: int) -> Column:
    """A quick version of ``_close`` on folded sketches, which are never
    further apart than the sketches themselves."""
    hamming = sum((F.bit_count(F.col(f"a.{f}").bitwiseXOR(F.col(f"b.{f}"))) for f in _FOLDED), F.lit(0))
    return _sizes_fit(percent) & _few_enough(hamming, percent)


def _sizes_fit(percent: int) -> Column:
    return (100 * F.least("a.n_shingles", "b.n_shingles")
            >= percent * F.greatest("a.n_shingles", "b.n_shingles"))


def _few_enough(hamming: Column, percent: int) -> Column:
    return (100 + percent) * hamming <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _hamming() -> Column:
    """In how many bits the sketches of ``a`` and ``b`` differ, the longer folded onto the shorter."""
    return F.expr("""
      aggregate(sequence(0, least(size(a.sketch), size(b.sketch)) - 1), 0, (sum, i) -> sum + bit_count(
        a.sketch[i] ^ if(size(a.sketch) > size(b.sketch), a.sketch[i + size(b.sketch)], 0L)
        ^ b.sketch[i] ^ if(size(b.sketch) > size(a.sketch), b.sketch[i + size(a.sketch)], 0L)))""")


def _close(percent: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` allow a similar pair."""
    return _sizes_fit(percent) & _few_enough(_hamming(), percent)


def _meetings(rest: DataFrame, percent: int) -> DataFrame:
    """(src, dst) of the nodes in ``rest`` that share a key, are in different
    groups and may be similar.

    Near texts share many keys. Their pair arises at the lowest one, and at
    others only if that is not among the ``lowest`` of both.
    """
    met = F.array_min(F.array_intersect("a.lowest", "b.lowest"))
    return (rest.alias("a").join(rest.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.grp") < F.col("b.grp"))
                                 & _may_be_close(percent) & F.coalesce(met >= F.col("a.key"), F.lit(True)))
            .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")))


def _one_key_per_list(members: DataFrame) -> DataFrame:
    """``members`` (key, node, leader) of one key for each list of nodes.

    Keys with the very same nodes bring together the same pairs. Lists are
    told apart by their length and 128 bits of hashes.
    """
    lists = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                       F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    kept = lists.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key")
    return members.withColumn("h", F.shiftright("key", 60)).join(
        kept.withColumn("h", F.shiftright("key", 60)), ["key", "h"]).select(*members.columns)


def _similar(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (src, dst) whose shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    wanted = ids.join(nodes.select("node", "first_id"), "node").checkpoint()
    small = wanted.count() <= BROADCAST_IDS
    texts = docs.select(F.col("doc_id").alias("first_id"), "text").join(
        F.broadcast(wanted) if small else wanted, "first_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [shingle_hashes(t or "", width) for t in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.ListArray.from_arrays(offsets, np.concatenate(found).view(np.int64))],
                    ["node", "tokens"])

    tokens = texts.select("node", "text").mapInArrow(sets, "node bigint, tokens array<bigint>")
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(tokens.select(F.col("node").alias("src"), F.col("tokens").alias("x")), "src")
            .join(tokens.select(F.col("node").alias("dst"), F.col("tokens").alias("y")), "dst")
            .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared))
            .select("src", "dst"))


def _maybe_in(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """Drop most rows of ``keys`` whose key is not in ``shared``.

    The keys of ``shared`` are marked in a bit table of 2 ** 24 bits, at most
    2 ** 18 rows whatever the input, which every task gets. Most keys occur in
    one text only, so this spares shuffling them again.
    """
    place, bit = F.pmod(F.shiftright("key", 6), F.lit(1 << 18)), F.expr("shiftleft(1L, int(key & 63))")
    table = shared.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits"))
    return (keys.withColumn("place", place).join(F.broadcast(table), "place")
            .where(F.col("bits").bitwiseAND(bit) != 0).select(*keys.columns))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; component_id is the smallest doc_id that links
    lead to, the document's own included. Null and wordless texts have no
    shingles and link with nothing. Rows with a null doc_id stay, in a
    group of their own unless they have copies. Rows that repeat a doc_id
    should repeat its text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    _described(docs, width, percent).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")

    filled = described.where("n_shingles > 0")
    nodes = filled.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    keys = filled.select(F.explode("keys").alias("key"), "node")
    shared = (keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
              .where("leader < last").select("key", "leader"))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # joined on two columns so that both sides are shuffled for the join and a hot key's rows can be split
    members = (_maybe_in(keys, shared).withColumn("h", F.shiftright("key", 60))
               .join(shared.withColumn("h", F.shiftright("key", 60)), ["key", "h"])
               .select("key", "node", "leader").distinct())
    members.write.parquet(f"{folder}/members")
    members = _one_key_per_list(spark.read.parquet(f"{folder}/members")).checkpoint()
    lowest = members.groupBy("node").agg(F.slice(F.array_sort(F.collect_list("key")), 1, LOWEST_KEYS).alias("lowest"))
    sketched = (lowest.join(nodes, "node").withColumnRenamed("first_id", "doc_id")
                .join(filled.select("node", "doc_id", "n_shingles", "sketch"), ["node", "doc_id"]).drop("doc_id")
                .withColumns({f: F.expr(f"aggregate(filter(sketch, (x, i) -> i % {len(_FOLDED)} = {n}), 0L, (a, x) -> a ^ x)")
                              for n, f in enumerate(_FOLDED)}))
    sketched.write.parquet(f"{folder}/sketched")
    sketched = spark.read.parquet(f"{folder}/sketched")

    def near_leaders(candidates: DataFrame) -> DataFrame:
        """Links of nodes to one similar leader each, of those in (member, leader): the nearest by its sketch."""
        apart = _hamming() / (F.col("a.n_shingles") + F.col("b.n_shingles"))
        near = (candidates.distinct().join(sketched.alias("a"), F.col("member") == F.col("a.node"))
                .join(sketched.alias("b"), F.col("leader") == F.col("b.node")).where(_close(percent))
                .groupBy(F.col("a.node").alias("src")).agg(F.min(F.struct(apart.alias("apart"), "b.node")).alias("nearest"))
                .select("src", F.col("nearest.node").alias("dst")).checkpoint())
        return _similar(docs, nodes, near, width, percent)

    links = near_leaders(members.where("node != leader").select(F.col("node").alias("member"), "leader")).checkpoint()
    rest, pairs_before, turn = members.select("key", "node"), math.inf, 0
    while True:
        grouped = (rest.select("key", "node").join(component_labels(links).withColumnRenamed("node_id", "node"), "node", "left")
                   .select("key", "node", F.coalesce("component_id", "node").alias("grp")).checkpoint())
        in_key = (grouped.groupBy("key", "grp").agg(F.count(F.lit(1)).cast("double").alias("n"))
                  .groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.count(F.lit(1)).alias("groups"))
                  .where("groups > 1").checkpoint())
        size = in_key.agg(F.coalesce(F.sum(F.col("n") * F.col("n") - F.col("squares")) / 2, F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0.0))).first()
        # keys whose nodes are all in one group are done
        rest = grouped.join(in_key.select("key"), "key").checkpoint()
        # other leaders join more of a large group while its pairs far outnumber its rows and still become fewer
        if size[0] <= PAIRS_PER_ROW * size[1] or size[0] > 0.8 * pairs_before:
            break
        pairs_before, turn = size[0], turn + 1
        leaders = rest.groupBy("key").agg(F.min_by(F.struct("node", "grp"), F.xxhash64("node", F.lit(turn))).alias("first"))
        others = (rest.withColumn("h", F.shiftright("key", 60)).join(leaders.withColumn("h", F.shiftright("key", 60)), ["key", "h"])
                  .where("grp != first.grp").select(F.col("node").alias("member"), F.col("first.node").alias("leader")))
        links = links.unionByName(near_leaders(others)).checkpoint()

    rest = rest.join(sketched.drop("sketch"), "node").checkpoint()
    across = (_meetings(rest, percent).distinct().join(sketched.alias("a"), F.col("src") == F.col("a.node"))
              .join(sketched.alias("b"), F.col("dst") == F.col("b.node")).where(_close(percent))
              .select("src", "dst").checkpoint())
    more = _similar(docs, nodes, across, width, percent)

    groups = component_labels(links.unionByName(more)).withColumnRenamed("node_id", "node")
    named = nodes.select("node", "first_id").join(groups, "node", "left")
    joined = named.where("component_id is not null")
    smallest = joined.groupBy("component_id").agg(F.min("first_id").alias("group_id"))
    of_node = (named.join(smallest, "component_id", "left")
               .select("node", F.coalesce("group_id", "first_id").alias("group_id")))
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
            .join(of_node, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id")))
