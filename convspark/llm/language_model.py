"""A bigram language model with deleted interpolation, counted on and applied to all documents.

A token's probability mixes three maximum-likelihood estimates: by the word before, by
the token's own frequency, and uniform. How much each counts depends on how often the word
before was seen: for each such bucket, expectation-maximisation learns the weights on
documents left out of the counts.

Documents are gathered into blocks. A block asks for each of its distinct words and
word pairs once: it sends sorted hashes with its own counts to the owner of their range,
who adds up all blocks' counts and answers in the same order. So the counts of the corpus
are never in one place, and a frequent pair crosses the network once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import fold, mix, word_hashes, written

BLOCK_TOKENS = 1 << 20
TOKENS_PER_OWNER = 10_000_000  # training tokens whose counts one owner adds up, about
EM_ROUNDS = 60
HELD_OUT, TUNING, TRAINING = 0, 1, 2
_ORDERS = (1, 2)
_END, _START = np.uint64(1), np.uint64(2)
_BINS = 8  # to a factor of two, of the estimates that the weights are learned on

_BLOCKS = "block long, doc_ids array<long>, roles array<int>, lengths array<int>, words binary, hashes binary"
_ANSWERS = "block long, gram long, owner long, distinct long, counts binary, tuning binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, byte by byte of their places and compressed: small ones take little."""
    raw = np.ascontiguousarray(values, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return zstandard.compress(np.ascontiguousarray(raw.T).tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number = TaskContext.get().partitionId(), 0
    held: list[tuple] = []

    def block() -> pa.RecordBatch:
        ids, roles, tokens = zip(*held)
        hashes, words = np.unique(np.concatenate(tokens), return_inverse=True)
        return pa.RecordBatch.from_pylist(
            [{
                "block": (part << 32) + number, "doc_ids": ids, "roles": roles, "lengths": [len(t) for t in tokens],
                "words": pack(words), "hashes": pack(hashes),
            }],
            schema=pa.schema([
                ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("roles", pa.list_(pa.int32())),
                ("lengths", pa.list_(pa.int32())), ("words", pa.binary()), ("hashes", pa.binary()),
            ]),
        )

    size = 0
    for batch in batches:
        for doc_id, role, text in zip(batch["doc_id"].to_pylist(), batch["role"].to_pylist(), batch["text"]):
            held.append((doc_id, role, np.append(word_hashes(text.as_py()), _END)))
            size += len(held[-1][2])
            if size >= BLOCK_TOKENS:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


class _Block:
    """The tokens of a block, and the distinct keys of its words and word pairs."""

    def __init__(self, row: dict):
        self.row = row
        self.lengths = np.array(row["lengths"], dtype=np.int64)
        self.ends = np.cumsum(self.lengths)
        self.roles = np.repeat(np.array(row["roles"]), self.lengths)
        self.tokens = unpack(row["hashes"])[unpack(row["words"]).astype(np.int64)]

    def keys(self, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys, and which of them each token has."""
        if gram == 1:
            return np.unique(self.tokens, return_inverse=True)
        before = np.concatenate(([_START], self.tokens[:-1]))
        before[self.ends[:-1]] = _START
        return np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens), return_inverse=True)


def _owner(keys: np.ndarray, owners: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def _ask(owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = _Block(row)
            for gram in _ORDERS:
                keys, which = block.keys(gram)
                counts = np.bincount(which[block.roles != HELD_OUT], minlength=len(keys))
                tuning = np.bincount(which[block.roles == TUNING], minlength=len(keys))
                cuts = np.searchsorted(_owner(keys, owners), np.arange(owners + 1))
                for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        steps = np.diff(keys[a:b], prepend=np.uint64(0))
                        yield pa.RecordBatch.from_pylist([{
                            "gram": gram, "owner": owner, "block": row["block"], "steps": pack(steps),
                            "counts": pack(counts[a:b]), "tuning": pack(tuning[a:b]),
                        }])

    return run


def _add_up(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
    """The counts of all blocks together, for each block in the order of its keys."""
    keys = [np.cumsum(unpack(s), dtype=np.uint64) for s in asked["steps"]]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    out = {"block": asked["block"], "gram": key[0], "owner": key[1]}
    for name in ("counts", "tuning"):
        total = np.bincount(which, np.concatenate([unpack(c) for c in asked[name]]), len(distinct)).astype(np.uint64)
        if name == "counts":
            out["distinct"] = int(np.count_nonzero(total))
        out[name] = [pack(total[w]) for w in np.split(which, cuts)]
    return pd.DataFrame(out)[["block", "gram", "owner", "distinct", "counts", "tuning"]]


def _estimates(row: dict, size: dict, left_out: bool) -> tuple[_Block, np.ndarray, np.ndarray, np.ndarray]:
    """Per token of a block: its count, the bucket of the word before, and the two estimates relative to the uniform one."""
    block = _Block(row)
    found = {}
    for gram in _ORDERS:
        answers = sorted((a["owner"], a) for a in row["answers"] if a["gram"] == gram)
        counts = np.concatenate([unpack(a["counts"]) for _, a in answers]).astype(np.int64)
        if left_out:
            counts -= np.concatenate([unpack(a["tuning"]) for _, a in answers]).astype(np.int64)
        found[gram] = counts[block.keys(gram)[1]]
    total, docs = (size["tokens"] - size["tuning_tokens"], size["docs"] - size["tuning_docs"]) if left_out else (
        size["tokens"], size["docs"]
    )
    context = np.concatenate(([docs], found[1][:-1]))
    context[block.ends[:-1]] = docs
    uniform = 1 / (size["distinct"] + 1)
    single = found[1] / max(total, 1) / uniform
    double = found[2] / np.maximum(context, 1) / uniform
    return block, found[1], np.frexp(context.astype(float))[1], np.stack([np.ones(len(single)), single, double], axis=1)


def _tuning_cases(size: dict):
    """Counts of tuning tokens by bucket and (rounded) estimates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block, _, buckets, estimates = _estimates(row, size, left_out=True)
            own = block.roles == TUNING
            with np.errstate(divide="ignore"):
                bins = np.where(estimates > 0, np.round(np.log2(estimates) * _BINS) + 1024, 0).astype(np.int64)[own]
            codes, times = np.unique((buckets[own].astype(np.int64) << 24) + (bins[:, 1] << 12) + bins[:, 2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(times)], names=["code", "times"])

    return run


def learn_weights(codes: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights (bucket x estimate) by expectation-maximisation; a bucket without cases has equal ones."""
    bins = np.stack([np.full(len(codes), 1024), codes >> 12 & 4095, codes & 4095], axis=1)
    estimates, buckets = np.where(bins > 0, 2.0 ** ((bins - 1024) / _BINS), 0), codes >> 24
    weights = np.full((65, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        parts = weights[buckets] * estimates
        parts *= (times / parts.sum(axis=1))[:, None]
        weights = np.stack([np.bincount(buckets, p, 65) for p in parts.T], axis=1) + 1
        weights = weights / weights.sum(axis=1, keepdims=True)
    return weights


def _score(size: dict, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block, counts, buckets, estimates = _estimates(row, size, left_out=False)
            distinct, total = size["distinct"], size["tokens"]
            score = np.log10((weights[buckets] * estimates).sum(axis=1) / (distinct + 1))
            base = np.log10((counts + 1) / (total + distinct + 1))
            firsts = block.ends - block.lengths
            n = len(firsts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(row["roles"]) == HELD_OUT),
                    pa.array(block.lengths), pa.array(np.add.reduceat((counts > 0).astype(np.int64), firsts)),
                    pa.array(np.full(n, total)), pa.array(np.add.reduceat(base, firsts)), pa.array(np.add.reduceat(score, firsts)),
                ],
                names=[c.split()[0] for c in _SCORES.split(", ")],
            )

    return run


def score_documents(docs: DataFrame, folds: int = 7, held_out_fold: int = 2, tuning_fold: int = 3) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` (``doc_id``, ``text``) under a model of those not held out.

    Tokens are words between ASCII white space, A to Z in lower case, and one end for each text. Returns
    per row: doc_id, held_out, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (add-one unigrams) and score. A null text is an empty one, with its
    end alone; repeated rows count each; a null id is in fold 0; an empty table gives no rows.
    """
    of = fold(F.col("doc_id"), folds)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.when(of == held_out_fold, HELD_OUT).when(of == tuning_fold, TUNING).otherwise(TRAINING).alias("role"),
        F.col("text").cast("binary").alias("text"),
    )
    blocks = written(rows.mapInArrow(_to_blocks, _BLOCKS), "blocks")
    each = blocks.select(F.explode(F.arrays_zip("roles", "lengths")).alias("d")).select("d.*").where(F.col("roles") != HELD_OUT)
    tuned = F.col("roles") == TUNING
    size = each.agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("lengths"), F.lit(0)).alias("tokens"),
        F.count_if(tuned).alias("tuning_docs"), F.coalesce(F.sum(F.when(tuned, F.col("lengths"))), F.lit(0)).alias("tuning_tokens"),
    ).first().asDict()
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size["tokens"] // TOKENS_PER_OWNER))
    answers = written(
        blocks.mapInArrow(_ask(owners), "gram long, owner long, block long, steps binary, counts binary, tuning binary")
        .groupBy("gram", "owner").applyInPandas(_add_up, _ANSWERS),
        "counts",
    )
    per_owner = answers.where("gram = 1").groupBy("owner").agg(F.first("distinct").alias("n"))
    size["distinct"] = per_owner.agg(F.sum("n")).first()[0] or 0

    told = answers.groupBy("block").agg(F.collect_list(F.struct("gram", "owner", "counts", "tuning")).alias("answers"))
    met = blocks.join(told, "block")
    # buckets and rounded estimates have a fixed number of combinations
    cases = met.mapInArrow(_tuning_cases(size), "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))
    found = np.array([tuple(r) for r in cases.collect()], dtype=np.int64).reshape(-1, 2)
    return met.mapInArrow(_score(size, learn_weights(found[:, 0], found[:, 1])), _SCORES)
