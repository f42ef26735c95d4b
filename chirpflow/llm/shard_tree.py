"""Assign documents to shards by a weighted hash tree.

Shards hang below racks, racks below regions. At each level a document draws
``-ln(u) / weight`` for every branch, u being a hash of its id and the
branch's name, and follows the smallest draw; a branch gets documents in
proportion to its weight. Draws depend on one branch only, so a changed
weight moves documents into or out of that branch and nowhere else. New
capacity joins as a branch of its own at the top: what moves goes there.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


@dataclass(frozen=True)
class Branch:
    """A region, rack or shard. Shards have a number and no branches."""

    name: str
    branches: tuple[Branch, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(b.weight for b in self.branches) if self.branches else self.own_weight

    def below(self) -> list[Branch]:
        """This branch and all under it, top first."""
        found = [self]
        for branch in found:  # grows as it is read
            found += branch.branches
        return found


def _follow(docs: DataFrame, key: Column, tree: Branch, out: str) -> DataFrame:
    """Add the shard number that ``key`` leads to, level by level."""
    docs, level = docs.withColumn(out, F.lit(tree.name)), (tree,)
    while level := tuple(b for b in level if b.branches):
        choices = F.create_map(*[column for parent in level for column in (
            F.lit(parent.name), F.array(*[F.struct(F.lit(b.name).alias("name"), F.lit(b.weight).alias("weight"))
                                          for b in parent.branches]))])
        draws = F.transform(choices[F.col(out)], lambda b: F.struct(
            (-F.log(_uniform(key, b["name"])) / b["weight"]).alias("draw"), b["name"].alias("name")))
        docs = docs.withColumn(out, F.coalesce(F.array_min(draws)["name"], F.col(out)))
        level = tuple(b for parent in level for b in parent.branches)
    numbers = F.create_map(*[F.lit(x) for b in tree.below() if not b.branches for x in (b.name, b.shard)])
    return docs.withColumn(out, numbers[F.col(out)])


def _uniform(key: Column, name: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(key, name), 11) + 0.5) / 2.0**53


def even_tree(regions: int, racks: int, shards: int) -> Branch:
    """Equal shards, numbered from 0 in order of region and rack."""
    return Branch("root", tuple(
        Branch(f"region{r}", tuple(
            Branch(f"region{r}/rack{k}", tuple(
                Branch(f"shard{n}", shard=n) for n in range((r * racks + k) * shards, (r * racks + k + 1) * shards)))
            for k in range(racks)))
        for r in range(regions)))


def with_new_shard(tree: Branch, number: int) -> Branch:
    """The tree with one more shard, in a region of its own."""
    region = Branch(f"region-of-shard{number}", (Branch(f"shard{number}", shard=number),))
    return replace(tree, branches=(*tree.branches, region))


def assign_shards(docs: DataFrame, tree: Branch, grown: Branch) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row.

    ``shard`` follows from doc_id and ``tree`` alone (law: key), as
    ``grown_shard`` does from ``grown``. Slots number a shard's rows from 0
    without gaps. Size is the text's UTF-8 bytes plus 8. A null text counts
    as empty; rows with a null doc_id share a shard.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        # a shard's rows are numbered in many parts; copies of a row spread over them
        F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(parts)).alias("part"))
    placed = _follow(_follow(rows, key, tree, "shard"), key, grown, "grown_shard").checkpoint()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(inside)).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))
