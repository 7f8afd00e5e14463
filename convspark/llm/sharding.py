"""Sharding by a weighted hash tree.

Shards hang in a tree of regions and racks. A row descends it: at each level
every child draws a hash of (row key, child) scaled by the weight below it, and
the best draw wins. A draw depends on that child alone, so when the weight of a
subtree grows, rows move only into that subtree, and a new region takes rows only
into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# slots are counted within this many parts of a shard, so that no task numbers a whole shard
SLOT_PARTS = 4096


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards, numbered from 0, filled rack by rack and region by region."""
    per_region = racks_per_region * shards_per_rack
    return [Shard(i // per_region, i // shards_per_rack, i) for i in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which is alone in a new region and rack."""
    return [*tree, Shard(*(1 + max(getattr(s, k) for s in tree) for k in ("region", "rack", "shard")), weight)]


def _best(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the smallest exponential draw: chosen in proportion to its weight."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))

    def draw(child: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(unit) / F.lit(weight)).alias("draw"), F.lit(child).alias("child"))

    return F.least(*(draw(c, w) for c, w in sorted(weights.items())))["child"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard of a row key, as an expression; equal keys and null keys each go to one shard."""

    def descend(below: list[Shard], levels: tuple[str, ...]) -> Column:
        level, *rest = levels
        groups: dict[int, list[Shard]] = {}
        for s in below:
            if s.weight > 0:
                groups.setdefault(getattr(s, level), []).append(s)
        pick = _best(key, level, {c: sum(s.weight for s in g) for c, g in groups.items()})
        if not rest:
            return pick
        out = F.lit(None).cast("int")
        for child, group in groups.items():
            out = F.when(pick == child, descend(group, tuple(rest))).otherwise(out)
        return out

    return descend(tree, ("region", "rack", "shard")).cast("int")


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has none),
    text_crc32, law (``key``), shard, slot (gapless from 0 in each shard) and
    grown_shard (the shard under ``grown``, else null). Rows with a repeated or
    null id share a shard and have slots of their own. An empty table gives no
    rows. Other columns are not read.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("slot")), F.lit(SLOT_PARTS)))
    # at most shards x SLOT_PARTS rows, whatever the input
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(firsts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )
