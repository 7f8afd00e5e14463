"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from convspark.functions import sequences, time
from convspark.functions.ids import pad_multi_hot
from convspark.manifest import Feature, Manifest
from convspark.operators import embeddings as emb
from convspark.operators import histories, metrics, schema, splits
from convspark.operators.ordered import global_rank, running_totals


def test_running_totals_match_prefix_sums_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", i, rng.randint(0, 5)) for i in range(3000)] + [(f"g{k}", i, rng.randint(0, 5)) for k in range(20) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r["g"], r["o"]): r["v_before"] for r in running_totals(df, ["g"], ["o"], sum_cols=["v"], num_partitions=8).collect()}
    acc: dict[str, int] = {}
    for g, o, v in sorted(rows):
        assert got[(g, o)] == acc.get(g, 0)
        acc[g] = acc.get(g, 0) + v


def test_global_rank_is_the_sorted_position(spark):
    vals = list(range(500))
    random.Random(3).shuffle(vals)
    df = spark.createDataFrame([(v,) for v in vals], "k long")
    got = {r["k"]: r["rank"] for r in global_rank(df, ["k"], num_partitions=5).collect()}
    assert got == {v: v for v in vals}


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return 0.0
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_equals_pair_count_with_ties_and_one_class_groups(spark):
    rng = random.Random(11)
    rows = [("r1", 1, float(rng.choice([0, 1, 2, 3])), rng.randint(0, 1)) for _ in range(400)]
    rows += [("r1", 2, -0.0, 1), ("r1", 2, 0.0, 0), ("r1", 2, 1.0, 1)]
    rows += [("r2", 1, float(i), 1) for i in range(5)]  # one class only
    df = spark.createDataFrame(rows, "run_id string, step int, logit double, label int")
    got = {(r["run_id"], r["step"]): r["auc"] for r in metrics.roc_auc(df).collect()}
    for key in got:
        want = _auc([(s + 0.0, y) for g, st, s, y in rows if (g, st) == key])
        assert math.isclose(got[key], want, abs_tol=1e-12)


def _bucket(age: int) -> int:
    return min(sum(1 for e in time.TIME_BUCKET_EDGES if e < age), 62) + 1


def test_time_buckets_at_every_edge(spark):
    ts = 10_000_000_000
    ages = sorted({a for e in time.TIME_BUCKET_EDGES for a in (e - 1, e, e + 1)} | {0, 1, 400 * 86400})
    times = [ts - a for a in ages] + [0, ts + 50]  # no event, and a future event
    df = spark.createDataFrame([(ts, times)], "timestamp long, t array<long>")
    got = df.select(time.time_buckets(F.col("timestamp"), F.col("t")).alias("b")).first()["b"]
    assert got == [_bucket(a) for a in ages] + [0, 1]
    assert len(time.TIME_BUCKET_EDGES) == 63


def test_padding_and_cutting_of_odd_lists(spark):
    rows = [([5, -1, None, 7, 0, 9],), (None,), ([],), ([3],)]
    df = spark.createDataFrame(rows, "a array<long>")
    out = df.select(
        pad_multi_hot(F.col("a"), 4).alias("p"),
        sequences.truncate_sequence(F.col("a"), 3, "head").alias("h"),
        sequences.truncate_sequence(F.col("a"), 3, "tail").alias("t"),
    ).collect()
    assert [r["p"] for r in out] == [[5, 0, 0, 7], [0, 0, 0, 0], [0, 0, 0, 0], [3, 0, 0, 0]]
    assert [r["h"] for r in out] == [[5, -1, 0], [0, 0, 0], [0, 0, 0], [3, 0, 0]]
    assert [r["t"] for r in out] == [[7, 0, 9], [0, 0, 0], [0, 0, 0], [3, 0, 0]]


def _table(spark, rows):
    return spark.createDataFrame(rows, "feature string, id long, vector array<float>")


def test_pool_ids_counts_repeats_and_missing_ids(spark):
    table = _table(spark, [("f", 1, [1.0, 2.0]), ("f", 2, [3.0, 4.0]), ("g", 1, [9.0, 9.0])])
    rows = spark.createDataFrame([(0, [1, 1, 2, 0]), (1, [5, 0]), (2, [0, 0]), (3, None)], "row_pos long, a array<long>")
    got = {r["row_pos"]: r["pooled"] for r in emb.pool_ids(rows, [("a", "f", "pooled")], table, width=2).collect()}
    assert got[0] == pytest.approx([5.0 / 3, 8.0 / 3])
    assert got[1] == [0.0, 0.0]  # an id without a row is a zero vector that counts
    assert got[2] == [0.0, 0.0] and got[3] == [0.0, 0.0]


def test_attention_pool_is_a_softmax_weighted_mean(spark):
    events = [[1.0, 0.0], [0.0, 1.0], [2.0, 2.0]]
    target = [0.5, -1.0]
    df = spark.createDataFrame(
        [(events, target), ([[1.0, 1.0], [3.0, 3.0]], [0.0, 0.0]), ([], [1.0, 1.0])],
        "e array<array<float>>, t array<float>",
    )
    out = [r["p"] for r in df.select(emb.attention_pool(F.col("e"), F.col("t"), width=2).alias("p")).collect()]
    s = [sum(a * b for a, b in zip(target, e)) for e in events]
    w = [math.exp(x) / sum(math.exp(y) for y in s) for x in s]
    assert out[0] == pytest.approx([sum(wi * e[k] for wi, e in zip(w, events)) for k in range(2)], rel=1e-5)
    assert out[1] == pytest.approx([2.0, 2.0])  # equal scores give the plain mean
    assert out[2] == [0.0, 0.0]


def test_fingerprint_ignores_order_and_sees_changes(spark):
    rows = [("f", i, [float(i), 0.5]) for i in range(1, 50)] + [("g", 1, [1.0, 1.0])]
    a = emb.fingerprint(_table(spark, rows)).first()
    shuffled = rows[:]
    random.Random(5).shuffle(shuffled)
    b = emb.fingerprint(_table(spark, shuffled).repartition(7)).first()
    changed = rows[:-1] + [("g", 1, [1.0, 1.5])]
    c = emb.fingerprint(_table(spark, changed)).first()
    assert (a["n_tables"], a["n_params"]) == (2, 100)
    assert a["digest"] == b["digest"] != c["digest"]


def test_shuffle_batches_place_every_row_once(spark):
    df = spark.createDataFrame([(i,) for i in range(1000)], "row_pos long")
    out = splits.shuffle_batches(df, seed=42, batch_size=256).collect()
    places = {(r["batch"], r["pos"]) for r in out}
    assert len(places) == 1000 and {r["row_pos"] for r in out} == set(range(1000))
    sizes = {}
    for b, _ in places:
        sizes[b] = sizes.get(b, 0) + 1
    assert sorted(sizes.values()) == [232, 256, 256, 256]
    again = {r["row_pos"]: (r["batch"], r["pos"]) for r in splits.shuffle_batches(df, seed=42, batch_size=256).collect()}
    assert again == {r["row_pos"]: (r["batch"], r["pos"]) for r in out}
    assert [r["row_pos"] for r in sorted(out, key=lambda r: (r["batch"], r["pos"]))] != list(range(1000))


def test_splits_need_two_blocks(spark):
    df = spark.createDataFrame([(i, 100 - i) for i in range(999)], "row_pos long, timestamp long")
    with pytest.raises(splits.SplitError):
        splits.split_by_time(df)


def test_time_split_keeps_blocks_whole(spark):
    # three blocks of 4 rows; the middle block holds the newest rows
    ts = [1, 2, 3, 4, 90, 91, 92, 5, 10, 11, 12, 13]
    df = spark.createDataFrame(list(enumerate(ts)), "row_pos long, timestamp long")
    got = {r["block_id"]: r["split"] for r in splits.split_by_time(df, 0.34, block_rows=4).assignment().collect()}
    assert got == {0: "train", 1: "train", 2: "valid"}  # ordered by earliest time: 0 (1), 1 (5), 2 (10)


def _brute_histories(samples, actions, domains, L):
    seen, acts = set(), []
    for a in actions:
        if a[0] in seen or a[3] is None:
            continue
        seen.add(a[0])
        acts.append(a)
    out = {}
    for pos, user, ts in samples:
        for d in domains:
            mine = sorted(((a[3], a[0], a[4], a[5]) for a in acts if a[1] == user and a[2] == d and a[3] < ts), reverse=True)[:L]
            out[(pos, d)] = ([m[2] for m in mine], [m[3] if m[3] is not None else 0 for m in mine], [m[0] for m in mine])
    return out


def test_build_histories_match_a_brute_force_as_of_scan(spark):
    rng = random.Random(1)
    # made-up action log: a hot user with many actions, equal times, re-delivered copies and null times
    actions, aid = [], 0
    for user, n in [(1, 60), (2, 5), (3, 0)]:
        for _ in range(n):
            aid += 1
            row = (aid, user, rng.choice(["seq_a", "seq_b"]), rng.choice([None] + list(range(100, 130))), rng.randint(1, 9), rng.choice([None, 0, 4]))
            actions.append(row)
            if rng.random() < 0.2:
                actions.append(row)
    samples = [(i, rng.choice([1, 1, 2, 3]), rng.randint(95, 135)) for i in range(40)]
    s = spark.createDataFrame(samples, "row_pos long, user_id long, timestamp long")
    a = spark.createDataFrame(actions, "action_id long, user_id long, domain string, event_ts long, item_id long, side_id long")
    got = {(r["row_pos"], r["domain"]): (r["items"], r["sides"], r["times"]) for r in histories.build_histories(s, a, ["seq_a", "seq_b"], 4).collect()}
    assert got == _brute_histories(samples, actions, ["seq_a", "seq_b"], 4)


def test_select_best_step_stops_after_patience(spark):
    aucs = [0.60, 0.65, 0.64, 0.66, 0.66, 0.65, 0.60, 0.61, 0.70]
    df = spark.createDataFrame([("r", i + 1, v) for i, v in enumerate(aucs)], "run_id string, step int, auc double")
    r = metrics.select_best_step(df, patience=3).first()
    assert (r["best_step"], r["best_auc"], r["stop_step"]) == (4, 0.66, 7)


def test_infer_feature_schema_on_odd_columns(spark):
    rows = [(None, [3, None, 7], [1.5, float("nan")], [1_700_000_000, 5]), (None, None, None, None), (None, [], [], [0])]
    df = spark.createDataFrame(rows, "user_int_feats_2 long, item_int_feats_9 array<long>, user_dense_feats_4 array<float>, domain_q_seq_8 array<long>")
    got = {r["column"]: (r["family"], r["fid"], r["domain"], r["vocab"], r["dim"]) for r in schema.infer_feature_schema(df).collect()}
    assert got == {
        "user_int_feats_2": ("user_int", 2, None, 1, 1),
        "item_int_feats_9": ("item_int", 9, None, 8, 3),
        "user_dense_feats_4": ("user_dense", 4, None, None, 2),
        "domain_q_seq_8": ("seq", 8, "seq_q", 1_700_000_001, None),
    }


def test_detect_time_feature_uses_the_first_positive_values(spark):
    # column 1 holds timestamps only after its first 512 positive values; column 2 from the start
    n = 600
    rows = [(i, [5], [0, 1_600_000_000 + i]) for i in range(n)]
    rows[-1] = (n - 1, [1_700_000_000] * 10, [0])
    df = spark.createDataFrame(rows, "row_pos long, domain_z_seq_1 array<long>, domain_z_seq_2 array<long>")
    r = schema.detect_time_feature(df).first()
    assert (r["domain"], r["ts_fid"], r["hits"]) == ("seq_z", 2, 512)
    none = spark.createDataFrame([(0, [1, 2]), (1, None)], "row_pos long, domain_y_seq_3 array<long>")
    r = schema.detect_time_feature(none).first()
    assert (r["ts_fid"], r["hits"]) == (None, 0)


def test_leading_rows_come_from_the_files_that_hold_them(spark, tmp_path):
    from convspark.sources import samples

    for i in range(4):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.parquet(str(tmp_path / "t" / f"{i}"))
    df = samples.read_parquet(spark, str(tmp_path / "t"))
    for first, files in ((0, 0), (10, 1), (15, 2), (100, 4)):
        head = samples.with_row_pos(df, first=first)
        assert sorted(r["row_pos"] for r in head.collect()) == list(range(min(first, 40)))
        plan = head._jdf.queryExecution().executedPlan()
        assert head.rdd.getNumPartitions() <= max(files, 1), plan.toString()


def test_time_lists_are_found_beyond_the_leading_rows(spark, tmp_path):
    from convspark.plans import datasets

    # made up for the test: the first list of times is empty for 900 rows
    late = F.when(F.col("id") >= 900, F.array(F.col("id") + 1_600_000_000, F.lit(1_700_000_000)))
    spark.range(3000).select(F.array("id").alias("domain_a_seq_1"), late.alias("domain_a_seq_2")).coalesce(1).write.parquet(
        str(tmp_path / "impressions.parquet")
    )
    for first_rows in (4, 600, 4096):
        found = datasets.detect_time_feature(spark, str(tmp_path), first_rows=first_rows).collect()
        assert [tuple(r) for r in found] == [("seq_a", 2, 512)]


def test_event_vectors_hold_all_side_lists_with_the_time_added_to_each(spark):
    table = spark.createDataFrame(
        [("a", 1, [1.0, 0.0]), ("b", 1, [0.0, 10.0]), ("b", 2, [0.0, 20.0]), ("t", 3, [100.0, 100.0])],
        "feature string, id long, vector array<float>",
    )
    rows = spark.createDataFrame(
        [(0, [1, 0, 0], [2, 1, 0], [3, 0, 0], [1.5, 0.0, 0.0], 2), (1, [0], [0], [0], [0.0], 0)],
        "row_pos long, x array<long>, y array<long>, buckets array<int>, deltas array<double>, n int",
    )
    sides = [("x", "a"), ("y", "b")]
    found = emb.embed_events(rows, sides, "buckets", "n", table, "t", width=2)
    assert {r["row_pos"]: r["events"] for r in found.collect()} == {0: [[101.0, 100.0, 100.0, 120.0], [0.0, 0.0, 0.0, 10.0]], 1: []}
    found = emb.embed_events(rows, sides, "deltas", "n", table, None, width=2, time_weights=[2.0, 4.0])
    assert {r["row_pos"]: r["events"] for r in found.collect()} == {0: [[4.0, 6.0, 3.0, 26.0], [0.0, 0.0, 0.0, 10.0]], 1: []}


def test_features_without_named_groups_are_groups_of_their_own():
    m = Manifest([Feature("item_int", 5, 9, 1), Feature("user_int", 3, 9, 2), Feature("user_dense", 4, None, 2)])
    assert {name: [f.fid for f in group] for name, group in m.groups().items()} == {"user_int_feats_3": [3], "item_int_feats_5": [5]}


def test_attention_takes_another_scorer(spark):
    row = spark.range(1).select(F.expr("array(array(1f, 2f), array(3f, 6f))").alias("e"), F.expr("array(5f, 5f)").alias("t"))
    even = emb.attention_pool(F.col("e"), F.col("t"), width=2, scorer=lambda target, event: F.lit(0.5))
    assert row.select(even).first()[0] == [2.0, 4.0]


def test_equal_chunks_fill_up_with_zeros(spark):
    from convspark.operators.features import equal_chunks

    row = spark.range(1).select(F.array(*(F.lit(i).cast("long") for i in range(1, 6))).alias("v"))
    assert list(row.select(*equal_chunks(F.col("v"), 3)).first()) == [[1, 2], [3, 4], [5, 0]]


def test_manifest_reads_the_compact_layout():
    text = json.dumps({
        "user_int": [[1, 100, 1], [15, 50, 4]], "item_int": [[5, 30, 1]], "user_dense": [[61, 16]],
        "seq": {"seq_a": {"prefix": "domain_a_seq", "ts_fid": 39, "features": [[38, 1000], [39, 0]]}},
    })
    m = Manifest.from_json(text)
    assert m.columns() == [
        "user_int_feats_1", "user_int_feats_15", "item_int_feats_5", "user_dense_feats_61", "domain_a_seq_38", "domain_a_seq_39",
    ]
    assert m.by_column("user_int_feats_15").dim == 4 and m.by_column("user_dense_feats_61").vocab is None
    assert m.domain("seq_a").time_column == "domain_a_seq_39" and m.domain("seq_a").side_columns == ["domain_a_seq_38"]
    assert Manifest.from_json(m.to_json()).features == m.features


def test_user_history_features_match_brute_force_with_a_heavy_user(spark):
    rng = random.Random(5)
    actions, samples = [], []
    aid = 0
    for user, n in (("hot", 1500), ("u1", 40), ("u2", 3)):
        uid = {"hot": 1, "u1": 2, "u2": 3}[user]
        for _ in range(n):
            aid += 1
            ts = None if rng.random() < 0.02 else rng.randint(0, 20 * 86400)
            row = (aid, uid, rng.choice(["seq_a", "seq_b"]), ts, rng.randint(1, 30))
            actions.append(row)
            if rng.random() < 0.05:
                actions.append(row)  # re-delivered copy
        for _ in range(n // 10 + 2):
            samples.append((len(samples), uid, rng.choice([0, 86400, rng.randint(0, 21 * 86400)])))
    samples.append((len(samples), 4, 10 * 86400))  # a user with no actions
    a = spark.createDataFrame(actions, "action_id long, user_id long, domain string, event_ts long, item_id long")
    s = spark.createDataFrame(samples, "row_pos long, user_id long, timestamp long")
    got = {(r["row_pos"], r["domain"]): tuple(r[1:]) for r in histories.user_history_features(s, a, ["seq_a", "seq_b"]).collect()}
    unique = {r[0]: r for r in actions if r[3] is not None}.values()
    assert len(got) == 2 * len(samples)
    for pos, uid, ts in samples:
        for d in ("seq_a", "seq_b"):
            before = [r for r in unique if r[1] == uid and r[2] == d and r[3] < ts]
            last = max((r[3] for r in before), default=None)
            want = (
                d, len(before), sum(r[3] >= ts - 86400 for r in before), sum(r[3] >= ts - 7 * 86400 for r in before),
                len({r[4] for r in before}), last, None if last is None else ts - last,
            )
            assert got[(pos, d)] == want


def test_embedding_coverage_counts_missing_ids_like_brute_force(spark):
    rng = random.Random(9)
    feats = [Feature("user_int", 1, 50, 1), Feature("item_int", 11, 40, 3)]

    def rows(n, hot):
        out = []
        for _ in range(n):
            scalar = hot if rng.random() < 0.4 else rng.choice([None, -1, 0, 7, 49, 50, 120, rng.randint(1, 60)])
            tags = None if rng.random() < 0.1 else [rng.choice([None, -3, 0, 5, 39, 40, hot, rng.randint(1, 45)]) for _ in range(rng.randint(0, 6))]
            out.append((scalar, tags))
        return out

    train, evals = rows(400, 3), rows(150, 30)
    schema = "user_int_feats_1 long, item_int_feats_11 array<long>"
    known = {("user_int_feats_1", i) for i in range(1, 25)} | {("item_int_feats_11", i) for i in range(1, 20)}
    table = spark.createDataFrame([(f, i, [0.0] * 8) for f, i in sorted(known)], "feature string, id long, vector array<float>")
    got = {r["column"]: tuple(r[1:5]) for r in emb.embedding_coverage(
        spark.createDataFrame(train, schema), spark.createDataFrame(evals, schema), feats, table).collect()}

    def sent(data):
        out = []
        for scalar, tags in data:
            if scalar is not None and 0 < scalar < 50:
                out.append(("user_int_feats_1", scalar))
            out += [("item_int_feats_11", t) for t in (tags or [])[:3] if t is not None and 0 < t < 40]
        return out

    for col in ("user_int_feats_1", "item_int_feats_11"):
        t = [k for k in sent(train) if k[0] == col]
        e = [k for k in sent(evals) if k[0] == col]
        assert got[col] == (len(t), sum(k not in known for k in t), len(e), sum(k not in known for k in e))
