"""Exact deduplication by exchanging compressed fingerprints instead of texts.

Each part of the table sorts its rows' fingerprints and sends every owner of a
range of them its share, as Golomb-Rice coded differences. The owner answers with
one bit for each: whether another part has it too. Only the rows so suspected
have their texts shuffled, where grouping compares them byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import may_be_among, written

ROWS_PER_OWNER = 5_000_000  # at most, about, so that an owner's fingerprints fit in a task

_SENT = (
    "part int, owner int, n int, first long, bits int, quotients binary, remainders binary, "
    "doc_ids array<long>, digests array<binary>, fingerprints array<long>"
)
_FIELDS = pa.schema(
    [
        ("part", pa.int32()), ("owner", pa.int32()), ("n", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()),
        ("quotients", pa.binary()), ("remainders", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
        ("digests", pa.list_(pa.binary())), ("fingerprints", pa.list_(pa.int64())),
    ]
)


def rice_encode(values: np.ndarray) -> tuple[int, int, int, bytes, bytes]:
    """(count, first value, remainder bits, quotients, remainders) of ascending unsigned 64-bit values."""
    steps = np.diff(values)
    bits = int(np.log2(max(1.0, float(values[-1] - values[0]) / len(values))))
    ends = np.cumsum((steps >> np.uint64(bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    unary[ends] = 1
    rest = (steps[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return len(values), int(values[0].astype(np.int64)), bits, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def rice_decode(n: int, first: int, bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The values that ``rice_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))[: n - 1]
    steps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    rest = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8))[: (n - 1) * bits].reshape(n - 1, bits)
    steps += (rest.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.concatenate(([np.uint64(first % (1 << 64))], steps)).cumsum(dtype=np.uint64)


def _owner(fingerprints: np.ndarray, owners: int) -> np.ndarray:
    """Owners hold ranges of fingerprints, so that what each gets is sorted."""
    return ((fingerprints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _send(rows: DataFrame, owners: int) -> DataFrame:
    """Per part of ``rows``, one message to each owner and one row that keeps what the answers refer to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        part = TaskContext.get().partitionId()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        own = np.unique(prints)
        cuts = np.searchsorted(_owner(own, owners), np.arange(owners + 1))
        out = [
            (part, owner, *rice_encode(own[a:b]), None, None, None)
            for owner, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
        ]
        out.append((part, *[None] * 6, table["doc_id"].to_pylist(), table["digest"].to_pylist(), prints.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _FIELDS)], schema=_FIELDS)

    return rows.mapInArrow(run, _SENT)


def _answer(key: tuple, messages: pd.DataFrame) -> pd.DataFrame:
    """An owner's bit per fingerprint of each message: whether another message has it."""
    values = [rice_decode(*m) for m in messages[["n", "first", "bits", "quotients", "remainders"]].itertuples(index=False)]
    every = np.sort(np.concatenate(values))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    answers = [np.packbits(np.isin(v, shared)).tobytes() for v in values]
    return pd.DataFrame({"part": messages["part"], "owner": key[0], "shared": answers})


def _flag(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prints = np.array(row["fingerprints"], dtype=np.int64).view(np.uint64)
                own, place, times = np.unique(prints, return_inverse=True, return_counts=True)
                cuts = np.searchsorted(_owner(own, owners), np.arange(owners + 1))
                shared = times > 1
                for answer in row["answers"]:
                    a, b = cuts[answer["owner"]], cuts[answer["owner"] + 1]
                    shared[a:b] |= np.unpackbits(np.frombuffer(answer["shared"], dtype=np.uint8))[: b - a].astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["digests"], pa.binary()), pa.array(shared[place])],
                    names=["doc_id", "digest", "suspected"],
                )

    return run


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Group rows of ``docs`` (``doc_id``, ``text``) whose texts differ in white space at most.

    Returns every row's doc_id, keep_id (the smallest id of its group), group_size,
    kept (whether it is the one that stays) and text_sha256 (lower-case hex, of the text with
    white space as single spaces). A null text equals an empty one. Repeated rows count
    each; of rows that share the smallest id, one is kept. A null id is never the
    smallest unless its group has no other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // ROWS_PER_OWNER))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    text = normalised(F.col("text"))
    signed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("fingerprint")
    )
    sent = written(_send(signed, owners), "fingerprints")
    answers = (
        sent.where("owner is not null").select("part", "owner", "n", "first", "bits", "quotients", "remainders")
        .groupBy("owner").applyInPandas(_answer, "part int, owner int, shared binary")
        .groupBy("part").agg(F.collect_list(F.struct("owner", "shared")).alias("answers"))  # one answer per owner
    )
    flagged = written(
        sent.where("owner is null").select("part", "doc_ids", "digests", "fingerprints").join(answers, "part")
        .mapInArrow(_flag(owners), "doc_id long, digest binary, suspected boolean")
        .withColumn("row", F.monotonically_increasing_id()),
        "suspects",
    )
    suspected = may_be_among(flagged.where("suspected").select("doc_id"))
    groups = (
        docs.where(suspected(F.col("doc_id"))).select("doc_id", text.alias("text"))
        .groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy(F.unhex(F.sha2("text", 256)).alias("digest"))
        .agg(
            F.when(F.count("*") == 1, F.min("keep_id"))
            .otherwise(F.raise_error(F.lit("different texts have the same SHA-256 digest"))).alias("keep_id"),
            F.max("group_size").alias("group_size"),
        )
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    first = flagged.where("suspected").groupBy("digest").agg(first.alias("first")).select("digest", F.col("first.row").alias("first"))
    keep = F.coalesce("keep_id", "doc_id")
    return flagged.join(groups.join(first, "digest"), "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("row") == F.coalesce("first", "row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
