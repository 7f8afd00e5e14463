"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has 30 MinHash values of 16 bits each, cut into 6 chunks of 5. Two
signatures that differ in at most 11 values differ in at most one value of some
chunk, so they agree on that chunk with one value left out: 5 keys a chunk find
every such pair. Documents with a Jaccard similarity of 0.85 differ in 4.5 values on
average; more than 11 is a chance below one in a thousand, and even then most
pairs share a key.

Pairs are not written out within a group of copies. A key's members are compared
with its leader, the one with the fewest shingles of its own. Then only members of
different components are compared, and only where what each shares with the leader
leaves room for a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import may_be_among, mix, word_hashes, written
from convspark.llm.components import components

CHUNKS = 6
CHUNK_VALUES = 5
_SEEDS = mix(np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, words: int = 3) -> np.ndarray:
    """Distinct hashes of the runs of ``words`` words; a shorter text is one run, and no words give none."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)])
    return np.unique(runs)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, xors, values = [], [], [], []
            for text in batch["text"]:
                own = shingles(text.as_py(), words)
                sizes.append(len(own))
                sums.append(int(mix(own + np.uint64(7)).sum(dtype=np.uint64).astype(np.int64)))
                xors.append(int(np.bitwise_xor.reduce(mix(own)).astype(np.int64)))
                least = [int((own * seed).min() >> np.uint64(16)) & 0xFFFF for seed in _SEEDS] if len(own) else None
                values.append(least)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(xors, pa.int64()),
                    pa.array(values, pa.list_(pa.int32())),
                ],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "signature"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                own = [shingles(t.as_py(), words).view(np.int64) for t in some["text"]]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(own, pa.list_(pa.int64()))], names=["doc", "shingles"])

    return run


def _keys(signature: Column) -> Column:
    """A key for each chunk and each of its values left out."""
    chunks = [range(c * CHUNK_VALUES, (c + 1) * CHUNK_VALUES) for c in range(CHUNKS)]
    return F.array(*(F.xxhash64(F.lit(out), *(signature[i] for i in c if i != out)) for c in chunks for out in c))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough, given their sizes and how many shingles only they have."""
    n1, own1, n2, own2 = (F.col(f"{x}.{c}") for x in (a, b) for c in ("n", "own"))
    return 100 * F.least(n1 - own1, n2 - own2) >= percent * F.greatest(n1 + own2, n2 + own1)


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with how many shingles their full sets share and have together."""
    left, right = (sets.select(F.col("doc").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
        .select("a", "b", "shared", (F.col("both") - F.col("shared")).alias("union"))
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return _measured(pairs, sets).where(100 * F.col("shared") >= percent * F.col("union")).select("a", "b")


def _may_link_beside(a: str, b: str, percent: int) -> Column:
    """Whether two members of a key can link, given what each shares with the key's leader.

    They share at most the smaller of both parts inside the leader, and the smaller of both
    parts outside that some other document has too.
    """
    n1, in1, out1, n2, in2, out2 = (F.col(f"{x}.{c}") for x in (a, b) for c in ("n", "inside", "outside"))
    shared = F.least(in1, in2) + F.least(out1, out2)
    return 100 * shared >= percent * (n1 + n2 - shared)


def find_near_copies(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """Group rows of ``docs`` (``doc_id``, ``text``) that are linked by similar texts.

    Two documents are linked if their sets of distinct ``words``-word shingles (A to Z in
    lower case) have a Jaccard similarity of at least ``percent`` per cent; found pairs are confirmed on
    the full sets. Returns every row's doc_id, n_shingles, component_id (the
    smallest id it is linked to, over any number of links) and kept (whether it has that id).
    Null texts and texts without words have no shingles and link with nothing. Rows with the
    same id are one document. Rows with a null id have a null component and are kept. An
    empty table gives no rows.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    signed = written(
        docs.mapInArrow(
            _signatures(words), "doc_id long, n_shingles long, set_sum long, set_xor long, signature array<int>"
        ),
        "signatures",
    )
    # one document stands for all with the same set
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("doc"), F.any_value("signature").alias("signature")
    )
    keyed = classes.select("doc", F.explode(_keys(F.col("signature"))).alias("key"))
    crowded = keyed.groupBy("key").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    members = written(keyed.join(crowded, "key", "left_semi"), "members")
    met = members.select(F.col("doc").alias("doc_id")).distinct()
    likely = docs.where(may_be_among(met)(F.col("doc_id")))
    sets = written(likely.join(met, "doc_id", "left_semi").mapInArrow(_sets(words), "doc long, shingles array<long>"), "sets")
    alone = (
        sets.select("doc", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.min("doc").alias("doc"), F.count("*").alias("times"))
        .where("times = 1").groupBy("doc").agg(F.count("*").alias("own"))
    )
    known = sets.select("doc", F.size("shingles").cast("long").alias("n")).join(alone, "doc", "left").select(
        "doc", "n", F.coalesce("own", F.lit(0)).alias("own")
    ).where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    members = written(members.join(known, "doc"), "comparable")

    leaders = members.groupBy("key").agg(F.min(F.struct("own", "doc", "n")).alias("leader")).select("key", "leader.*")
    led = members.alias("m").join(leaders.alias("l"), "key").where(F.col("m.doc") != F.col("l.doc"))
    near = led.where(_may_link("m", "l", percent))
    first = written(
        _linked(near.select(F.col("m.doc").alias("a"), F.col("l.doc").alias("b")).distinct(), sets, percent), "links"
    )
    # what the leaders have not joined: pairs from different components that share a key
    roots = components(first)
    joined = members.join(roots, F.col("doc") == F.col("node"), "left").select(
        "key", "doc", "n", "own", F.coalesce("root", "doc").alias("component")
    )
    open_keys = joined.groupBy("key").agg(F.min("component").alias("l"), F.max("component").alias("m")).where("l < m")
    contested = joined.join(open_keys.select("key"), "key").join(leaders.select("key", F.col("doc").alias("leader")), "key")
    contested = written(contested, "contested")
    inside = _measured(contested.select(F.col("doc").alias("a"), F.col("leader").alias("b")).distinct(), sets)
    placed = contested.join(inside.select(F.col("a").alias("doc"), F.col("b").alias("leader"), "shared"), ["doc", "leader"]).select(
        "key", "doc", "component", "n", F.col("shared").alias("inside"),
        F.when(F.col("doc") == F.col("leader"), 0).otherwise(F.col("n") - F.col("shared") - F.col("own")).alias("outside"),
    )
    # a document has at most 30 keys; a pair is looked at under the first that both have
    keys = contested.groupBy("doc").agg(F.collect_set("key").alias("keys"))
    placed = written(placed.join(keys, "doc"), "placed")
    at_first = F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key")
    rest = (
        placed.alias("a").join(placed.alias("b"), "key")
        .where((F.col("a.component") < F.col("b.component")) & _may_link_beside("a", "b", percent) & at_first)
        .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()
    )
    roots = components(first.union(_linked(rest, sets, percent)))
    found = classes.drop("signature").join(roots, F.col("doc") == F.col("node"), "left").select(
        *same, F.coalesce("root", "doc").alias("root")
    )
    component = F.coalesce("root", "doc_id")
    return signed.drop("signature").join(found, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )
