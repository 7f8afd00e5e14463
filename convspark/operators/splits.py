"""Blocks, time splits, head samples and seeded shuffles of sample tables.

A block is ``block_rows`` consecutive rows in source order, the unit of
splitting: blocks stay whole, so a split never cuts a block. Splits are
decided on the block table (one row per block, a thousandth of the rows) and
attached back to rows by ``block_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.operators.ordered import global_rank
from convspark.session import checkpointed
from convspark.sources.samples import ROW_POS

BLOCK_ROWS = 1000
VALID_RATIO = 0.1
# Largest block table attached to rows by broadcast (a block-id / split pair is a few bytes);
# beyond it the attach is a shuffle join planned by Spark.
BROADCAST_BLOCK_LIMIT = 4_000_000


class SplitError(ValueError):
    """Raised when a table has too few blocks to split."""


def with_block_id(df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    return df.withColumn("block_id", F.floor(F.col(ROW_POS) / F.lit(block_rows)).cast("long"))


def block_time_stats(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per block: ``n_rows``, ``min_ts``, ``max_ts`` and ``time_rank`` by (min_ts, block_id)."""
    blocks = (
        with_block_id(rows.select(ROW_POS, "timestamp"), block_rows)
        .groupBy("block_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))
    )
    return global_rank(blocks, ["min_ts", "block_id"], name="time_rank").select(
        "block_id", "n_rows", "min_ts", "max_ts", "time_rank"
    )


def n_valid_blocks(n_blocks: int, valid_ratio: float = VALID_RATIO) -> int:
    """``min(max(1, int(n * ratio)), n - 1)``; fewer than two blocks cannot be split."""
    if n_blocks < 2:
        raise SplitError(f"need at least 2 blocks to split, got {n_blocks}")
    return min(max(1, int(n_blocks * valid_ratio)), n_blocks - 1)


class BlockSplit:
    """The split of a sample table's blocks, decided once and reused.

    ``blocks`` is checkpointed (reliably, into the shared checkpoint folder) so
    that every use reads the same assignment without rescanning the samples.
    """

    def __init__(self, blocks: DataFrame, n_blocks: int):
        self.blocks = blocks
        self.n_blocks = n_blocks

    @property
    def n_train(self) -> int:
        return self.blocks.filter(F.col("split") == "train").count()

    def assignment(self) -> DataFrame:
        return self.blocks.select("block_id", "split")

    def attach(self, rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Add ``block_id`` and ``split`` to rows that carry ``row_pos``."""
        assignment = self.assignment()
        if self.n_blocks <= BROADCAST_BLOCK_LIMIT:
            assignment = F.broadcast(assignment)
        return with_block_id(rows, block_rows).join(assignment, "block_id", "left")


def split_by_time(rows: DataFrame, valid_ratio: float = VALID_RATIO, block_rows: int = BLOCK_ROWS) -> BlockSplit:
    """The newest blocks by (min timestamp, block_id) are 'valid', the others 'train'."""
    stats = checkpointed(block_time_stats(rows, block_rows))
    n = stats.count()
    k = n_valid_blocks(n, valid_ratio)
    blocks = stats.withColumn(
        "split", F.when(F.col("time_rank") >= F.lit(n - k), F.lit("valid")).otherwise(F.lit("train"))
    )
    return BlockSplit(blocks, n)


def split_by_position(rows: DataFrame, valid_ratio: float = VALID_RATIO, block_rows: int = BLOCK_ROWS) -> BlockSplit:
    """The last blocks in file order are 'valid', the others 'train'."""
    stats = checkpointed(block_time_stats(rows, block_rows))
    n = stats.count()
    k = n_valid_blocks(n, valid_ratio)
    blocks = stats.withColumn(
        "split", F.when(F.col("block_id") >= F.lit(n - k), F.lit("valid")).otherwise(F.lit("train"))
    )
    return BlockSplit(blocks, n)


def _with_train_rank(blocks: DataFrame) -> DataFrame:
    """Add ``train_rank``: 0-based rank of each train block by (min_ts, block_id); null for others."""
    train = blocks.filter(F.col("split") == "train").select("block_id", "min_ts")
    ranks = global_rank(train, ["min_ts", "block_id"], name="train_rank").select("block_id", "train_rank")
    return blocks.join(ranks, "block_id", "left")


def limit_train_fraction(split: BlockSplit, train_ratio: float) -> BlockSplit:
    """Keep the first ``max(1, int(n_train * ratio))`` train blocks by time; others become 'unused'."""
    n_train = split.blocks.filter(F.col("split") == "train").count()
    keep = max(1, int(n_train * train_ratio))
    blocks = _with_train_rank(split.blocks).withColumn(
        "split",
        F.when((F.col("split") == "train") & (F.col("train_rank") >= F.lit(keep)), F.lit("unused")).otherwise(F.col("split")),
    ).drop("train_rank")
    return BlockSplit(blocks, split.n_blocks)


def carve_holdout(split: BlockSplit, lo: float = 0.4, hi: float = 0.5) -> BlockSplit:
    """Train blocks ranked in ``[floor(lo * n_train), floor(hi * n_train))`` by time become 'holdout'."""
    n_train = split.blocks.filter(F.col("split") == "train").count()
    start, stop = math.floor(lo * n_train), math.floor(hi * n_train)
    rank = F.col("train_rank")
    blocks = _with_train_rank(split.blocks).withColumn(
        "split",
        F.when((F.col("split") == "train") & (rank >= F.lit(start)) & (rank < F.lit(stop)), F.lit("holdout")).otherwise(
            F.col("split")
        ),
    ).drop("train_rank")
    return BlockSplit(blocks, split.n_blocks)


def shuffle_batches(rows: DataFrame, seed: int = 42, batch_size: int = 256) -> DataFrame:
    """Seeded permutation of rows cut into batches: ``batch`` and ``pos`` within it.

    The permutation orders rows by a seeded 64-bit hash of ``row_pos`` (ties by
    ``row_pos``), and the global rank comes from range-partitioned running
    counts, so no step holds all rows in one task.
    """
    keyed = rows.withColumn("_shuffle_key", F.xxhash64(F.lit(seed), F.col(ROW_POS)))
    ranked = global_rank(keyed, ["_shuffle_key", ROW_POS], name="_shuffle_rank")
    return ranked.withColumn("batch", F.floor(F.col("_shuffle_rank") / F.lit(batch_size)).cast("long")).withColumn(
        "pos", F.pmod(F.col("_shuffle_rank"), F.lit(batch_size)).cast("int")
    ).drop("_shuffle_key", "_shuffle_rank")
