"""Encoded samples against vectors looked up and added one by one."""

from __future__ import annotations

import os
from bisect import bisect_left

import numpy as np
import pyarrow.parquet as pq
import pytest

from convspark.functions.time import TIME_BUCKET_EDGES
from convspark.manifest import DEFAULT_MAX_LENS, is_masked
from convspark.plans import common, embeddings


def encoded(row: dict, m, policies: dict, table: dict) -> dict:
    def vector(feature, i, vocab=None) -> np.ndarray:
        known = i is not None and i > 0 and (vocab is None or i < vocab)
        return np.array(table.get((feature, i), [0.0] * 8) if known else [0.0] * 8)

    def mean(f) -> np.ndarray:
        value = row[f.column]
        ids = [value] if not isinstance(value, list) else value[: f.dim]
        ids = [i for i in ids if i is not None and 0 < i < (f.vocab or 0)]
        return np.mean([vector(f.column, i) for i in ids], axis=0) if ids and not is_masked(f) else np.zeros(8)

    out = {}
    for family, chunks in (("user_int", 5), ("item_int", 2)):
        flat = np.concatenate([mean(f) for f in m.family(family)])
        flat = np.append(flat, np.zeros(-len(flat) % chunks))
        out[family.replace("int", "tokens")] = flat.reshape(chunks, -1)
    for d in m.domains():
        n = DEFAULT_MAX_LENS[d.name]

        def cut(column: str) -> list:
            values = row[column] or []
            return values[:n] if policies[d.name] == "head" else values[-n:]

        sides, times = [cut(s.column) for s in d.sides], cut(d.time_column)
        total, length = np.zeros(8 * len(sides)), max(map(len, sides))
        for k in range(length):
            t = times[k] if k < len(times) else None
            bucket = min(bisect_left(TIME_BUCKET_EDGES, max(row["timestamp"] - t, 0)), 62) + 1 if t else 0
            when = vector(f"{d.name}_time_bucket", bucket)
            total += np.concatenate([
                vector(s.column, ids[k] if k < len(ids) and not is_masked(s) else 0, s.vocab) + when for s, ids in zip(d.sides, sides)
            ])
        out[d.name] = total / max(length, 1)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_samples_are_encoded_as_one_by_one(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    m = common.manifest(spark, path)
    policies = common.policies(spark, path, m)
    table = {(r["feature"], r["id"]): r["vector"] for r in pq.read_table(f"{path}/embedding_vectors.parquet").to_pylist()}
    rows = pq.read_table(f"{path}/impressions.parquet").to_pylist()
    found = {r["row_pos"]: r.asDict() for r in embeddings.encode_samples(spark, path).collect()}
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        for name, want in encoded(row, m, policies, table).items():
            np.testing.assert_allclose(np.array(found[i][name]), want, atol=1e-5)
    pooled = {r["row_pos"]: r["pooled"] for r in embeddings.pool_sequence(spark, path).collect()}
    np.testing.assert_allclose([found[i]["seq_d"] for i in sorted(found)], [pooled[i] for i in sorted(pooled)], atol=1e-6)
