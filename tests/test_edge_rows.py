"""Rows at the edge of what jobs promise: groups without usable rows, strict modes, missing values, old events."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from convspark.operators.audits import AuditError
from convspark.operators.embeddings import fingerprint
from convspark.plans import audits, evaluation, features
from convspark.plans import model as pm
from convspark.sources.samples import MissingInputError


@pytest.fixture(scope="module")
def broken_runs(spark, tmp_path_factory):
    """Made-up predictions: run ``a`` has a step without a finite logit, run ``b`` has no other."""
    root = tmp_path_factory.mktemp("runs")
    nan, inf = float("nan"), float("inf")
    rows = [("a", 1, 0, -1.0), ("a", 1, 1, 2.0), ("a", 2, 0, nan), ("a", 2, 1, inf), ("b", 1, 1, nan)]
    preds = spark.createDataFrame(rows, "run_id string, step int, label int, logit double")
    preds.write.parquet(str(root / "run_predictions.parquet"))
    configs = spark.createDataFrame([("a", 1, "x", "{}")], "run_id string, seed long, model_family string, config string")
    configs.write.parquet(str(root / "run_configs.parquet"))
    return str(root)


def test_steps_without_finite_scores_stay_in_every_metric(spark, broken_runs, tmp_path):
    def by_step(df, column):
        return {(r["run_id"], r["step"]): r[column] for r in df.collect()}

    assert by_step(evaluation.roc_auc(spark, broken_runs), "auc") == {("a", 1): 1.0, ("a", 2): 0.0, ("b", 1): 0.0}
    losses = by_step(evaluation.log_loss(spark, broken_runs), "logloss")
    assert losses[("a", 2)] == losses[("b", 1)] == math.inf and losses[("a", 1)] < 1
    assert by_step(evaluation.bce_loss(spark, broken_runs), "bce")[("b", 1)] is None
    focal = evaluation.focal_loss(spark, broken_runs)
    assert by_step(focal, "mean_loss")[("a", 2)] is None and by_step(focal, "sum_loss")[("a", 2)] == 0.0
    assert {r["run_id"]: r["best_auc"] for r in evaluation.select_best_step(spark, broken_runs).collect()} == {"a": 1.0, "b": 0.0}
    compared = evaluation.compare_runs(spark, broken_runs, registry=str(tmp_path / "runs")).collect()
    assert {r["run_id"]: r["logloss"] for r in compared}["b"] == math.inf
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 2


def test_strict_modes_fail_on_bad_rows_only(spark, sf01, tmp_path):
    with pytest.raises(Exception, match="declared vocabulary"):
        features.clip_vocab(spark, sf01, strict=True).collect()
    for name in ("feature_manifest", "impressions"):
        rows = spark.read.parquet(os.path.join(sf01, f"{name}.parquet"))
        if name == "impressions":
            rows = rows.withColumns({"user_int_feats_1": F.lit(1).cast("long"), "item_int_feats_7": F.lit(1).cast("long"),
                                     "item_int_feats_11": F.array(F.lit(1).cast("long"))}).limit(50)
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert features.clip_vocab(spark, str(tmp_path), strict=True).agg(F.sum("n_oob")).first()[0] == 0
    report = audits.audit_training_data(spark, sf01).collect()
    assert not all(r["passed"] for r in report)
    with pytest.raises(AuditError, match="failed audits"):
        audits.audit_training_data(spark, sf01, strict=True)


def test_fingerprint_tells_where_a_value_is_missing(spark):
    def digest(vector):
        row = spark.createDataFrame([("f", 1, vector)], "feature string, id long, vector array<float>")
        return fingerprint(row).first()

    assert digest([1.0, None]) != digest([None, 1.0])


def test_missing_lists_have_no_length_without_ansi_mode(spark, odd):
    before = features.pad_multi_hot(spark, odd).agg(F.min("len")).first()[0]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert features.pad_multi_hot(spark, odd).agg(F.min("len")).first()[0] == before == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_named_model_folder_must_hold_a_model(spark, sf01, tmp_path):
    with pytest.raises(MissingInputError, match="no saved model"):
        pm.score_samples(spark, sf01, str(tmp_path / "mistyped"))


def test_the_oldest_kept_events_reach_the_model(spark, sf01, tmp_path):
    """A made-up signal: only the 91st latest event of a history tells conversions apart."""
    shutil.copy(os.path.join(sf01, "feature_manifest.parquet"), tmp_path / "feature_manifest.parquet")
    rows = spark.read.parquet(os.path.join(sf01, "impressions.parquet"))
    converted = F.xxhash64("timestamp", "user_id", "item_id") % 3 == 0
    steps = F.sequence(F.lit(1).cast("long"), F.lit(91).cast("long"))
    rows.withColumns({
        "label_type": F.when(converted, 2).otherwise(0),
        "domain_a_seq_38": F.concat(F.array_repeat(F.lit(7).cast("long"), 90), F.array(F.when(converted, 11).otherwise(12).cast("long"))),
        "domain_a_seq_39": F.transform(steps, lambda i: F.col("timestamp") - i * 60),
        "domain_a_seq_40": F.array_repeat(F.lit(1).cast("long"), 91),
    }).coalesce(1).write.parquet(str(tmp_path / "impressions.parquet"))
    out = pm.train_conversion_model(spark, str(tmp_path), str(tmp_path / "model"), str(tmp_path / "registry")).first()
    assert out["valid_auc"] > 0.95
