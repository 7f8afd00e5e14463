"""Rewritten sample tables: what the written folders hold, and laws that hold for any input."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from convspark.operators import audits, metrics
from convspark.operators.histories import known_rates
from convspark.plans import common, features, preparation


def test_repaired_samples_pass_the_audits_and_stay_as_they_are(spark, odd, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    report = preparation.repair_training_data(spark, odd, first)
    m = common.manifest(spark, first)
    assert set(m.features) == set(common.manifest(spark, odd).features)
    rows = common.samples(spark, first)
    times = [r["timestamp"] for r in rows.orderBy("row_pos").collect()]
    assert times == sorted(times) and len(times) == report.count()
    assert set(rows.columns) == set(common.samples(spark, odd).columns)
    assert audits.history_leak_probe(rows, m).agg(F.sum("n_leaks")).first()[0] == 0
    again = preparation.repair_training_data(spark, first, second).collect()
    assert all(r["pos"] == r["row_pos"] and r["n_removed"] == 0 for r in again) and len(again) == len(times)


def test_enriched_tables_can_be_featurized(spark, sf001, tmp_path):
    folder = str(tmp_path / "enriched")
    rates = {(r["source"], r["row_pos"]): r for r in preparation.enrich_samples(spark, sf001, folder).collect()}
    m, before = common.manifest(spark, folder), common.manifest(spark, sf001)
    new = [f.column for f in m.family("user_dense")[-2:]]
    assert len(m.features) == len(before.features) + 2
    for table in (common.SAMPLES, common.REQUESTS):
        old = common.samples(spark, sf001, ["user_id", "timestamp"], table).collect()
        rows = {r["row_pos"]: r for r in common.samples(spark, folder, table=table).collect()}
        assert {r["row_pos"]: (r["user_id"], r["timestamp"]) for r in old} == {i: (r["user_id"], r["timestamp"]) for i, r in rows.items()}
        for i, r in rows.items():
            assert r[new[0]][1] == pytest.approx(rates[table, i]["user_click_rate"] or 0, rel=1e-6)
            assert r[new[1]][2] == pytest.approx(rates[table, i]["item_conv_rate"] or 0, rel=1e-6)
    assert features.featurize(spark, folder).count() == len(common.samples(spark, sf001, ["timestamp"]).collect())


def test_enriched_rows_are_shuffled_once(spark, sf001, tmp_path, monkeypatch):
    written, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: written.append(self._df) or write(self, *args, **options))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # the rates of a large table don't fit into a broadcast
    try:
        preparation.enrich_samples(spark, sf001, str(tmp_path / "enriched"))
        for rows in written[:2]:
            rows.createOrReplaceTempView("enriched_rows")
            plan = spark.sql("EXPLAIN SELECT * FROM enriched_rows").first()[0]
            assert "SortMergeJoin" in plan and plan.count("Exchange") == 2  # the rows and their rates
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.catalog.dropTempView("enriched_rows")


def test_labels_count_only_once_they_are_known(spark):
    rnd = random.Random(3)  # invented samples, half of them of one user
    samples = [
        (rnd.choice([1, 1, 2, 3]), rnd.choice([None, 5, 6]), t := rnd.randrange(60), label := rnd.choice([None, 0, 1, 2]), label and rnd.choice([None, t + rnd.randrange(40)]))
        for _ in range(400)
    ]
    kind = "user_id long, item_id long, timestamp long, label_type int, label_time long"
    asks = [(i, rnd.choice([1, 2, 9]), rnd.choice([None, 5]), rnd.randrange(100)) for i in range(80)]
    found = known_rates(spark.createDataFrame(asks, "row_pos long, user_id long, item_id long, timestamp long"), spark.createDataFrame(samples, kind))
    for r in found.collect():
        for name, at in (("user", 0), ("item", 1)):
            earlier = [s for s in samples if s[at] is not None and s[at] == r[f"{name}_id"] and s[2] < r["timestamp"]]
            known = [s[3] for s in earlier if s[4] is not None and s[4] < r["timestamp"]]
            assert r[f"{name}_n"] == len(earlier)
            want = (sum(k in (1, 2) for k in known) / len(earlier), sum(k == 2 for k in known) / len(earlier)) if earlier else (None, None)
            assert (r[f"{name}_click_rate"], r[f"{name}_conv_rate"]) == want


def test_shift_is_zero_for_equal_tables_and_one_for_disjoint_ones(spark):
    kind = "x long, y array<long>"
    a = spark.createDataFrame([(1, [1, 2, None]), (0, None), (2, [2, -1])], kind)
    b = spark.createDataFrame([(7, [2, 2]), (None, [9])], kind)
    got = {r["column"]: tuple(r)[1:] for r in audits.id_shift(a, b, ["x", "y"]).collect()}
    assert got["x"] == (2, 1, 1.0, 1.0)
    assert got["y"] == (3, 3, pytest.approx(1 / 3), pytest.approx(1 / 3))
    back = {r["column"]: r["shift"] for r in audits.id_shift(b, a, ["x", "y"]).collect()}
    assert back == {c: v[3] for c, v in got.items()}
    assert all(r["shift"] == 0 for r in audits.id_shift(a, a, ["x", "y"]).collect())
    assert [tuple(r) for r in audits.id_shift(a, b.limit(0), ["x"]).collect()] == [("x", 2, 0, None, None)]


def test_the_latest_score_is_chosen_where_it_ranks_best(spark):
    # invented predictions: each user's last row tells its label, the earlier ones mislead
    rows = [("r", u, t, u * 2 + t, u % 2, (0.9 if u % 2 else 0.1) if t else (0.05 if u % 2 else 0.95)) for u in range(40) for t in (0, 1)]
    preds = spark.createDataFrame(rows, "run_id string, user_id long, timestamp long, row_pos long, label int, prob double")
    r = metrics.score_aggregations(preds).first()
    assert (r["n_rows"], r["auc_last"], r["chosen"]) == (80, 1.0, "last") and r["auc_mean"] < 0.5
    single = metrics.score_aggregations(preds.where("timestamp = 1")).first()
    assert single["auc_mean"] == single["auc_max"] == single["auc_last"] == 1.0 and single["chosen"] == "mean"
