"""Mention graph: adjacency lists, nodes, components and PageRank.

The graph comes from the message archive: every author is a node, and each
id in a message's mention list is an edge author -> mentioned id.
Iterative jobs (components, PageRank) run as DataFrame joins and
aggregates per round and cut their lineage with ``checkpoint()`` into the
shared checkpoint folder, so a lost executor only recomputes one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.common import MAX_BROADCAST_ROWS, ordered_lists

#: Edges whose components one task works out at a time.
EDGES_PER_TASK = 500_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def mention_edges(messages: DataFrame) -> DataFrame:
    """Edge table (src, dst, message_id, pos): one row per mention, in
    message order; repeats and self-mentions kept."""
    return (messages.select(F.col("user.id").alias("src"), F.col("id").alias("message_id"),
                            F.posexplode("entities.user_mentions.id").alias("pos", "dst"))
            .where(F.col("src").isNotNull()))


def mention_adjacency(messages: DataFrame) -> DataFrame:
    """(author_id, mentioned): every author's mentioned ids concatenated in
    message-id order, each message's list in its own order; [] if none.

    The lists are gathered with ``ordered_lists``, which sorts a prolific
    author's messages in many tasks before joining the sorted pieces; the
    result is still one array per author by definition, so for very active
    authors ``mention_edges`` is the fully distributed form.
    """
    per_message = (messages.select(
        F.col("user.id").alias("author_id"), F.col("id").alias("mid"),
        F.coalesce(F.col("entities.user_mentions.id"), F.array().cast("array<bigint>")).alias("ids"))
        .where(F.col("author_id").isNotNull()))
    return ordered_lists(per_message, ["author_id"], "mid", "ids", "mentioned")


def _authors(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("user.id").alias("node_id")).where(F.col("node_id").isNotNull())


def _mentioned(messages: DataFrame) -> DataFrame:
    return (messages.select(F.explode("entities.user_mentions.id").alias("node_id"))
            .where(F.col("node_id").isNotNull()))


def mention_nodes(messages: DataFrame) -> DataFrame:
    """(node_id, is_author) for every author or mentioned id, once."""
    flagged = (_authors(messages).withColumn("a", F.lit(True))
               .unionByName(_mentioned(messages).withColumn("a", F.lit(False))))
    return flagged.groupBy("node_id").agg(F.bool_or("a").alias("is_author"))


def mention_graph_size(messages: DataFrame) -> DataFrame:
    """One row: distinct authors (emitters) and distinct nodes."""
    nodes = mention_nodes(messages)
    return nodes.agg(F.count_if("is_author").alias("emitters"),
                     F.count(F.lit(1)).alias("nodes"))


def simple_edges(messages: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs with src != dst."""
    e = mention_edges(messages).select("src", "dst").where(F.col("dst").isNotNull())
    return e.where(F.col("src") != F.col("dst")).distinct()


def triangles(nodes: DataFrame, e: DataFrame) -> DataFrame:
    """(node_id, neighbours, triangles, clustering) of ``nodes`` (node_id)
    under undirected edges ``e`` (src, dst).

    Each edge points from the node with fewer neighbours to the one with
    more. Then no node points to more than the square root of twice the
    edges, so popular nodes' neighbours are never all paired: a triangle is a
    node that both ends of an edge point to.
    """
    edges = (e.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = (edges.select(F.explode(F.array("a", "b")).alias("node_id")).groupBy("node_id")
               .agg(F.count(F.lit(1)).alias("neighbours")).checkpoint())
    degree = [degrees.select(F.col("node_id").alias(end), F.col("neighbours").alias(f"n_{end}")) for end in ("a", "b")]
    order = F.array_sort(F.array(F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")),
                                 F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))))
    pointed = (edges.join(degree[0], "a").join(degree[1], "b")
               .select(order[0]["id"].alias("low"), order[1]["id"].alias("high")).checkpoint())
    targets = pointed.groupBy("low").agg(F.collect_list("high").alias("targets")).checkpoint()
    # a second join key, so that both sides are shuffled for the join and a popular node's edges can be split
    others = targets.select(F.col("low").alias("high"), F.col("targets").alias("others"), F.xxhash64("low").alias("h"))
    common = (pointed.join(targets, "low").withColumn("h", F.xxhash64("high")).join(others, ["high", "h"])
              .select("low", "high", F.array_intersect("targets", "others").alias("third"))
              .where(F.size("third") > 0))
    corner = F.concat(F.array(F.struct(F.col("low").alias("node_id"), F.size("third").alias("n")),
                              F.struct(F.col("high").alias("node_id"), F.size("third").alias("n"))),
                      F.transform("third", lambda x: F.struct(x.alias("node_id"), F.lit(1).alias("n"))))
    counted = common.select(F.inline(corner)).groupBy("node_id").agg(F.sum("n").alias("triangles"))
    found = F.coalesce("triangles", F.lit(0))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (nodes.join(degrees, "node_id", "left").join(counted, "node_id", "left")
            .select("node_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), found.alias("triangles"),
                    F.when(F.col("neighbours") > 1, found / pairs).otherwise(0.0).alias("clustering")))


def mention_triangles(messages: DataFrame) -> DataFrame:
    """Triangles and clustering of every user of the mention graph."""
    return triangles(mention_nodes(messages).select("node_id"), simple_edges(messages))


def connected_components(messages: DataFrame) -> DataFrame:
    """Weakly connected components of the mention graph."""
    return components(mention_nodes(messages).select("node_id"), simple_edges(messages))


def components(nodes: DataFrame, e: DataFrame) -> DataFrame:
    """(node_id, component_id, size): connected components of ``nodes``
    (node_id) under undirected edges ``e`` (src, dst), each labelled by its
    smallest node id."""
    labels = component_labels(e)
    named = (nodes.join(labels, "node_id", "left")
             .select("node_id", F.coalesce("component_id", "node_id").alias("component_id")))
    sizes = named.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "component_id").select("node_id", "component_id", "size")


def _contract(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Replace edges (hi, lo) by one star around the smallest node of each
    group they connect. Holds at most about ``most`` links at a time."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while x in parent:
            above = parent[x]
            parent[x] = x = parent.get(above, above)
        return x

    def stars() -> pd.DataFrame:
        return pd.DataFrame({"hi": list(parent), "lo": [root(x) for x in list(parent)]}, dtype="int64")

    for frame in frames:
        for a, b in zip(frame["hi"].tolist(), frame["lo"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > most:
            yield stars()
            parent.clear()
    yield stars()


def component_labels(e: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(node_id, component_id) for every node with an edge in ``e``
    (src, dst), component_id being the smallest node id of its component.

    Each round first contracts the edges a task holds to stars. Edges that
    fit into one task are then done. Others go through alternating stars: the
    large star links every neighbour above a node to the smallest node it
    sees, the small star does so for those below, and the edge list turns into
    one star per component in a number of rounds that grows with the logarithm
    of a chain's length. Rounds go on until the edge list no longer changes;
    each is checkpointed.
    """
    edges = (e.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").cast("bigint").alias("hi"), F.least("src", "dst").cast("bigint").alias("lo"))
             .distinct().checkpoint())
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)).alias("n"),
                         F.bit_xor(F.xxhash64("hi", "lo")).alias("x")).first()
        tasks = -(-mark["n"] // edges_per_task)
        if tasks and mark != before:
            edges = edges.coalesce(tasks).mapInPandas(lambda frames: _contract(frames, edges_per_task), "hi bigint, lo bigint")
        if tasks == 1:
            edges = edges.checkpoint()
        if tasks <= 1 or mark == before:
            return edges.select(F.col("hi").alias("node_id"), F.col("lo").alias("component_id")).unionByName(
                edges.select(F.col("lo").alias("node_id"), F.col("lo").alias("component_id")).distinct())
        before = mark
        both = edges.select(F.explode(F.array(
            F.struct(F.col("hi").alias("a"), F.col("lo").alias("b")),
            F.struct(F.col("lo").alias("a"), F.col("hi").alias("b")))).alias("x")).select("x.*").checkpoint()
        large = (_with_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "smallest").alias("b")).distinct())
        joined = _with_smallest(large)
        edges = (joined.select(F.explode(F.array(
            F.struct(F.col("a").alias("hi"), F.col("smallest").alias("lo")),
            F.struct(F.col("b").alias("hi"), F.col("smallest").alias("lo")))).alias("x"))
            .select("x.*").where("hi != lo").distinct().checkpoint())


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the smallest b of each a.

    The second join key makes Spark shuffle both sides for the join itself
    instead of reusing the aggregate's partitioning, so that adaptive
    execution can split the rows of a node with very many edges.
    """
    smallest = pairs.groupBy("a").agg(F.min("b").alias("smallest"))
    return (pairs.withColumn("h", F.xxhash64("a"))
            .join(smallest.withColumn("h", F.xxhash64("a")), ["a", "h"]).drop("h"))


def pagerank(messages: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_rounds: int = 1000) -> DataFrame:
    """(node_id, rank): PageRank fixed point over distinct non-self edges.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N),
    D being the rank held by nodes without out-edges. Each round is one
    join plus one aggregate; a single scalar job per round yields both the
    next D and the largest change relative to a node's own rank, which stops the
    loop; ranks shrink as a graph grows, so an absolute bound would not do.
    """
    nodes = mention_nodes(messages).select("node_id").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    e = simple_edges(messages)
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # Partitioned by source once (kept by the checkpoint): rounds that cannot
    # broadcast the ranks shuffle only the ranks. A source with very many edges
    # has several parts, each of which gets its rank.
    parts = F.col("deg") / EDGES_PER_TASK
    edges = (e.join(outdeg, "src").withColumn("part", F.pmod(F.xxhash64("dst"), F.ceil(parts)))
             .repartition(_partitions(nodes), "src", "part").checkpoint())
    ranks = (nodes.join(outdeg.withColumnRenamed("src", "node_id"), "node_id", "left")
             .select("node_id", F.lit(1.0 / n).alias("rank"), F.ceil(parts).alias("parts"),
                     F.col("deg").isNull().alias("dangling"))
             .checkpoint())
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    small = n <= MAX_BROADCAST_ROWS
    for _ in range(max_rounds):
        current = ranks.where("not dangling").select(
            F.col("node_id").alias("src"), "rank", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
        contrib = (edges.join(F.broadcast(current) if small else current, ["src", "part"])
                   .groupBy(F.col("dst").alias("node_id"))
                   .agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow")))
        new = (ranks.join(contrib, "node_id", "left")
               .select("node_id", "dangling", "parts", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                                       + F.lit(dangling_mass / n))).alias("rank"))
               .checkpoint())
        stats = new.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("d"),
                        F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta")).first()
        ranks = new.drop("old")
        dangling_mass = stats["d"] or 0.0
        if (stats["delta"] or 0.0) < tol:
            return ranks.select("node_id", "rank")
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")
