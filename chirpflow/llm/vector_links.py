"""Near-duplicate vectors found with hierarchical navigable small-world graphs.

Vectors are dealt over shards of bounded size, each with a graph of its own,
and every shard is queried with its own vectors and those of all shards before it.
A query that meets links spreads over all their neighbours, so its beam is
as wide as its group. Cosines are verified in double precision.

Each graph is audited once it is built: queries made up next to random rows
must find what brute force finds, however rare links are in the data. Its beam is
widened until they do; a graph that can't pass is not used, and its shard is
searched by brute force.

Links of two shards are kept as a bit table of fixed size, from which a task
returns counts and a spanning forest, never the pairs. Equal vectors are one
entry with a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.graph import component_labels

#: Vectors in a shard, and bytes where vectors are long.
SHARD_SIZE, SHARD_BYTES = 16_384, 64_000_000
QUERIES_AT_ONCE = 1024
#: Queries that a graph is audited with.
AUDIT_QUERIES = 512
_INDEX_SCHEMA = "shard int, size int, beam int, ids binary, counts binary, vectors binary, levels array<binary>, members array<binary>"


class SmallWorldGraph:
    """Layers of neighbour lists over unit vectors, the last layer over all.

    ``members`` holds each layer's rows, ``links`` their neighbours as
    places in the layer (-1: none). Rows join a layer in batches: a batch
    searches the layer as it stands, takes its own nearest members into
    account, keeps neighbours that are not closer to one another than to
    the row, and is linked back.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16, members=None, links=None):
        self.vectors = vectors.astype(np.float32)
        self.degree = degree
        self.members: list[np.ndarray] = members or []
        self.links: list[np.ndarray] = links or []

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, beam: int = 48, batch: int = 1024) -> SmallWorldGraph:
        graph = cls(vectors, degree)
        order = np.random.default_rng(7).permutation(len(vectors))
        sizes = [len(order)]
        while sizes[-1] > 4 * degree:  # each layer holds a random share of the one below
            sizes.append(sizes[-1] // degree)
        for size in reversed(sizes):
            graph._add_layer(order[:size], beam, batch)
        return graph

    def _add_layer(self, rows: np.ndarray, beam: int, batch: int) -> None:
        links = np.full((len(rows), 2 * self.degree), -1, dtype=np.int32)
        start = 0
        while start < len(rows):
            # the rows of the layer above come first, as searches start from them
            end = min(len(rows), start + min(batch, start) if start else max(64, len(self.members[-1]) if self.members else 0))
            queries = self.vectors[rows[start:end]]
            near = queries @ queries.T
            np.fill_diagonal(near, -2)
            inside = np.argsort(-near, axis=1)[:, :self.degree]
            found, score = inside + start, np.take_along_axis(near, inside, axis=1)
            if start:
                places, scores = self._search_layer(queries, rows[:start], links[:start], self._entries(queries), beam)
                found, score = np.hstack([found, places]), np.hstack([score, scores])
            self._connect(rows, links, start, found, score)
            start = end
        self.members.append(rows)
        self.links.append(links)

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        """Places to start from in the next layer: the best ones of the
        layers above, which are also its first rows."""
        entry = np.zeros((len(queries), 1), dtype=np.int64)
        for rows, links in zip(self.members, self.links):
            entry = self._search_layer(queries, rows, links, entry, 4)[0]
            entry = np.where(entry < 0, 0, entry)
        return entry

    def _connect(self, rows, links, start: int, found: np.ndarray, score: np.ndarray) -> None:
        order = np.argsort(-score, axis=1)
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        new = np.arange(start, start + len(found))
        links[new] = self._diverse(rows, found, score)
        source = np.repeat(new, links.shape[1])
        target = links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        old = links[np.unique(target)]
        touched = np.repeat(np.unique(target), links.shape[1])
        keep = old.ravel() >= 0
        source = np.concatenate([source, old.ravel()[keep]])
        target = np.concatenate([target, touched[keep]])
        pairs = np.unique(target.astype(np.int64) * len(rows) + source)
        target, source = np.divmod(pairs, len(rows))
        score = np.einsum("ij,ij->i", self.vectors[rows[target]], self.vectors[rows[source]])
        order = np.lexsort((-score, target))
        target, source, score = target[order], source[order], score[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = int(min(counts.max(initial=0), 4 * links.shape[1]))
        rank = np.arange(len(target)) - np.repeat(first, counts)
        table = np.full((len(nodes), width), -1, dtype=np.int64)
        scores = np.full((len(nodes), width), -2, dtype=np.float32)
        fits = rank < width
        at = np.repeat(np.arange(len(nodes)), counts)[fits]
        table[at, rank[fits]], scores[at, rank[fits]] = source[fits], score[fits]
        links[nodes] = self._diverse(rows, table, scores)

    def _diverse(self, rows, found: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Up to 2 * degree neighbours: first those not closer to a chosen
        one than to the row itself, then the nearest of the others."""
        most = 2 * self.degree
        found = found[:, :3 * most]
        score = score[:, :3 * most]
        out = np.full((len(found), most), -1, dtype=np.int32)
        for i in range(0, len(found), 512):
            part, to_row = found[i:i + 512], score[i:i + 512]
            points = self.vectors[rows[np.where(part < 0, 0, part)]]
            between = points @ points.transpose(0, 2, 1)
            chosen = np.zeros(part.shape, dtype=bool)
            for j in range(part.shape[1]):
                shaded = (chosen & (between[:, j] > to_row[:, j:j + 1])).any(axis=1)
                chosen[:, j] = (part[:, j] >= 0) & ~shaded
            rank = np.where(part < 0, 3, np.where(chosen, 0, 1))
            best = np.argsort(rank, axis=1, kind="stable")[:, :most]
            picked = np.where(np.take_along_axis(rank, best, 1) < 3, np.take_along_axis(part, best, 1), -1)
            out[i:i + 512, :picked.shape[1]] = picked
        return out

    def _search_layer(self, queries, rows, links, entry, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` places of each query, best first, with cosines."""
        n, each = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(rows) + 1), dtype=bool)
        places = np.full((n, beam), -1, dtype=np.int64)
        scores = np.full((n, beam), -2, dtype=np.float32)
        opened = np.ones((n, beam), dtype=bool)
        new = entry
        while True:
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new = np.where(seen[each, new], -1, new)
            seen[each, new] = True
            seen[:, -1] = True
            score = np.einsum("qd,qkd->qk", queries, self.vectors[rows[np.where(new < 0, 0, new)]])
            score[new < 0] = -2
            places, scores = np.hstack([places, new]), np.hstack([scores, score])
            opened = np.hstack([opened, new < 0])
            order = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            places, scores, opened = (np.take_along_axis(x, order, 1) for x in (places, scores, opened))
            waiting = np.where(opened, -3, scores)
            best = np.argsort(-waiting, axis=1)[:, :2]  # open two at a time
            ready = np.take_along_axis(waiting, best, 1) > -2
            if not ready.any():
                order = np.argsort(-scores, axis=1)
                return np.take_along_axis(places, order, 1), np.take_along_axis(scores, order, 1)
            np.put_along_axis(opened, best, True, axis=1)
            nodes = np.take_along_axis(places, best, 1)
            new = np.where(ready[:, :, None], links[np.where(ready, nodes, 0)], -1).reshape(n, -1).astype(np.int64)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) of all found with a cosine of ``least`` or more.

        The beam search finds where a query's links begin; from there every
        link's neighbours are tried until no more links turn up.
        """
        rows, links = self.members[-1], self.links[-1]
        upper = SmallWorldGraph(self.vectors, self.degree, self.members[:-1], self.links[:-1])
        places, scores = self._search_layer(queries, rows, links, upper._entries(queries), beam)
        query, slot = np.nonzero(scores >= least)
        found = query * len(rows) + places[query, slot]
        seen = np.zeros(len(queries) * len(rows), dtype=bool)
        seen[found] = True
        hits = [found]
        while len(found):
            query, place = np.divmod(found, len(rows))
            near = links[place].astype(np.int64)
            near = (query[:, None] * len(rows) + near)[near >= 0]
            near = np.unique(near[~seen[near]])
            seen[near] = True
            kept = []
            for part in np.array_split(near, len(near) // 200_000 + 1):
                q, p = np.divmod(part, len(rows))
                kept.append(part[np.einsum("ij,ij->i", queries[q], self.vectors[rows[p]]) >= least])
            found = np.concatenate(kept)
            hits.append(found)
        query, place = np.divmod(np.concatenate(hits), len(rows))
        return query, rows[place]


def audited_beam(graph: SmallWorldGraph, cosine: float, beam: int, recall: float) -> int:
    """The beam, ``beam`` or wider, with which searches find ``recall`` of all
    links, or 0 if none does before brute force is cheaper.

    Queries lie at random cosines of ``cosine`` or more from random rows. What
    they miss counts as a share of all links and as the mean of the queries,
    whichever is larger, so that large groups don't hide single links.
    """
    rng = np.random.default_rng(5)
    rows = graph.vectors[rng.permutation(len(graph.vectors))[:AUDIT_QUERIES]]
    aside = rng.normal(size=rows.shape)
    aside -= np.einsum("ij,ij->i", aside, rows)[:, None] * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near = rng.uniform(cosine, 1, size=(len(rows), 1))
    queries = (near * rows + np.sqrt(1 - near ** 2) * aside).astype(np.float32)
    true = queries @ graph.vectors.T >= cosine
    links = np.maximum(true.sum(axis=1), 1)
    while True:
        lost = true.copy()
        lost[graph.within(queries, cosine, beam)] = False
        lost = lost.sum(axis=1)
        if max(lost.sum() / links.sum(), (lost / links).mean()) <= 1 - recall:
            return beam
        beam *= 2
        if 8 * beam > len(graph.vectors):
            return 0


def _pack(shard: int, frame: pd.DataFrame, cosine: float, beam: int, recall: float) -> pd.DataFrame:
    frame = frame.sort_values("vec_id")
    vectors = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorldGraph.build(vectors)
    return pd.DataFrame({
        "shard": [shard], "size": [len(frame)], "beam": [audited_beam(graph, cosine, beam, recall)], "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
        "counts": [frame["copies"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
        "levels": [[x.tobytes() for x in graph.links]],
        "members": [[np.asarray(x, dtype=np.int64).tobytes() for x in graph.members]]})


class _Shard:
    def __init__(self, row):
        self.beam = row["beam"]
        self.ids = np.frombuffer(row["ids"], dtype=np.int64)
        self.counts = np.frombuffer(row["counts"], dtype=np.int64)
        self.vectors = np.frombuffer(row["vectors"], dtype=np.float64).reshape(len(self.ids), -1)
        members = [np.frombuffer(x, dtype=np.int64) for x in row["members"]]
        links = [np.frombuffer(x, dtype=np.int32).reshape(len(m), -1) for x, m in zip(row["levels"], members)]
        self.graph = SmallWorldGraph(self.vectors, links[0].shape[1] // 2, members, links)


def _link_table(a: _Shard, b: _Shard, cosine: float, same: bool) -> np.ndarray:
    """Bit table of the links from the rows of ``a`` to those of ``b``."""
    table = np.zeros((len(a.ids), -(-len(b.ids) // 8)), dtype=np.uint8)
    for start in range(0, len(a.ids), QUERIES_AT_ONCE):
        queries = a.vectors[start:start + QUERIES_AT_ONCE]
        if b.beam:
            query, row = b.graph.within(queries.astype(np.float32), cosine - 1e-4, b.beam)
        else:
            query, row = np.nonzero(queries.astype(np.float32) @ b.graph.vectors.T >= cosine - 1e-4)
        for part in np.array_split(np.arange(len(query)), len(query) // 100_000 + 1):
            q, r = query[part], row[part]
            exact = np.einsum("ij,ij->i", queries[q], b.vectors[r]) >= cosine
            q, r = q[exact] + start, r[exact]
            if same:  # found from one side, a link counts for both
                q, r = q[q != r], r[q != r]
                q, r = np.concatenate([q, r]), np.concatenate([r, q])
            np.bitwise_or.at(table, (q, r >> 3), np.uint8(128) >> (r & 7).astype(np.uint8))
    return table


def _summary(a: _Shard, b: _Shard, table: np.ndarray, same: bool) -> pd.DataFrame:
    """Links of each vector, and an edge from each to its local group."""
    ids = a.ids if same else np.concatenate([a.ids, b.ids])
    shift = 0 if same else len(a.ids)
    root, links = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    linked = np.nonzero(table.any(axis=1))[0]
    for start in range(0, len(linked), QUERIES_AT_ONCE):
        rows = linked[start:start + QUERIES_AT_ONCE]
        bits = np.unpackbits(table[rows], axis=1, count=len(b.ids))
        links[rows] += bits @ b.counts
        if not same:
            links[shift:] += a.counts[rows] @ bits
        u, v = np.nonzero(bits)
        _join(root, rows[u], v + shift)
    has = links > 0
    return pd.DataFrame({"vec_id": ids[has], "n_links": links[has], "group_id": ids[root[has]]})


def _join(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Give both ends of every pair the smaller of their roots, until done."""
    while len(u):
        low = np.minimum(root[u], root[v])
        np.minimum.at(root, root[u], low)
        np.minimum.at(root, root[v], low)
        while (root != root[root]).any():
            root[:] = root[root]
        apart = root[u] != root[v]
        u, v = u[apart], v[apart]


def vector_links(vectors: DataFrame, cosine: float = 0.9, beam: int = 32, recall: float = 0.98,
                 shard_size: int = SHARD_SIZE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``
    (vec_id, embedding).

    Two vectors link when their cosine is at least ``cosine``; every such
    pair reported is a true one. Vectors that are null, empty, zero, or hold null or
    non-finite components link with nothing, and so do vectors of
    different lengths. Audits demand ``recall`` of the links of their queries.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fit = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                     & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = rows.where(fit & F.col("vec_id").isNotNull())
    distinct = (valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("width", F.size("embedding")).checkpoint())
    shards = distinct.groupBy("width").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id")).withColumn(
        "shards", F.ceil(F.col("n") / F.least(F.lit(shard_size), F.ceil(SHARD_BYTES / (8 * F.col("width"))))).cast("int"))
    dealt = (distinct.join(shards.select("width", "shards"), "width")
             .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")).cast("int")))
    # a fixed number of partitions, which adaptive execution doesn't merge
    keys = ["width", "shards", "shard"]
    index = (dealt.repartition(max(tasks, 64), *keys).groupBy(*keys).applyInPandas(
        lambda key, frame: _pack(int(key[2]), frame, cosine, beam, recall).assign(width=int(key[0]), shards=int(key[1])),
        f"{_INDEX_SCHEMA}, width int, shards int").checkpoint())
    # every shard meets itself and those after it
    pairs = (index.withColumn("other", F.explode(F.sequence("shard", F.col("shards") - 1))).alias("a")
             .join(index.alias("b"), (F.col("a.width") == F.col("b.width")) & (F.col("a.other") == F.col("b.shard")))
             .select(F.struct("a.*").alias("a"), F.struct("b.*").alias("b")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a_row, b_row in zip(frame["a"], frame["b"]):
                a, b, same = _Shard(a_row), _Shard(b_row), a_row["shard"] == b_row["shard"]
                yield _summary(a, b, _link_table(a, b, cosine, same), same)

    found = (pairs.repartition(tasks)
             .mapInPandas(compare, "vec_id bigint, n_links bigint, group_id bigint").checkpoint())
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    groups = component_labels(found.select(F.col("vec_id").alias("src"), F.col("group_id").alias("dst")))
    of_value = (distinct.join(links, "vec_id", "left")
                .join(groups.withColumnRenamed("node_id", "vec_id"), "vec_id", "left")
                .select(F.xxhash64("embedding").alias("value"), "embedding",
                        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")))
    joined = (rows.withColumn("value", F.when(fit, F.xxhash64("embedding")))
              .withColumn("embedding", F.when(fit, F.col("embedding"))).join(of_value, ["value", "embedding"], "left"))
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
