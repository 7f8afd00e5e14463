"""The final model: parts by age, the choice by the holdout, and a saved model fitted on all rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from convspark.operators import model as mdl
from convspark.plans import common, model


def test_the_holdout_decides_among_the_best(spark, sf001, tmp_path):
    folder, registry = str(tmp_path / "model"), str(tmp_path / "registry")
    candidates = [{"reg_param": 1e-4, "max_iter": 3}, {"reg_param": 1e-2, "max_iter": 2}, {"reg_param": 10.0, "max_iter": 1}]
    found = model.select_final_model(spark, sf001, folder, registry, candidates).orderBy("candidate").collect()
    times = [r["timestamp"] for r in common.samples(spark, sf001, ["timestamp"]).collect()]
    shares = [(t - min(times)) / (max(times) - min(times)) for t in times]
    n_holdout, n_valid = sum(0.3 <= s < 0.32 for s in shares), sum(s >= 0.9 for s in shares)
    assert {tuple(r)[1:4] for r in found} == {(len(times) - n_holdout - n_valid, n_valid, n_holdout)}
    assert [r["candidate"] for r in sorted(found, key=lambda r: (-r["valid_auc"], r["candidate"]))] == [
        r["candidate"] for r in sorted(found, key=lambda r: r["valid_rank"])
    ]
    best = min((r for r in found if r["valid_rank"] < 3), key=lambda r: (-r["holdout_auc"], r["valid_rank"]))
    assert [r["candidate"] for r in found if r["chosen"]] == [best["candidate"]]
    saved, m, settings = mdl.load(spark, folder)
    assert settings.reg_param == candidates[best["candidate"] - 1]["reg_param"] and settings.policies
    assert model.score_samples(spark, sf001, folder).where(F.col("prob").between(0, 1)).count() > 0
    kept = {r["candidate"]: json.loads(r["settings"]) for r in spark.read.parquet(registry).collect()}
    assert [kept[i]["max_iter"] for i in (1, 2, 3)] == [3, 2, 1]


def test_no_rows_fail(spark, sf001, tmp_path):
    common.samples(spark, sf001).drop("row_pos").limit(0).write.parquet(str(tmp_path / "impressions.parquet"))
    spark.read.parquet(f"{sf001}/feature_manifest.parquet").write.parquet(str(tmp_path / "feature_manifest.parquet"))
    with pytest.raises(ValueError, match="no training rows"):
        model.select_final_model(spark, str(tmp_path))


def test_the_schema_of_the_vectors_stays_small(spark, sf001):
    m = common.manifest(spark, sf001)
    settings = mdl.ModelSettings(policies={d.name: "head" for d in m.domains()})
    featurized = mdl.featurize_for(common.checked_samples(spark, sf001, m, training=True), m, settings, training=True, keep=["row_pos"])
    vectors = mdl.vectors(featurized, m, settings, keep=["row_pos"])
    assert len(vectors.schema.json()) < 2000
    assert vectors.schema["features"].metadata["ml_attr"]["num_attrs"] == vectors.first()["features"].size
