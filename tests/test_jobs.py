"""End-to-end jobs: training and scoring with a saved model, splits written by
partition, request streams that survive a restart, and the
label-rate stream."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from convspark.operators import model as mdl
from convspark.plans import model as pm
from convspark.plans import streams
from convspark.streaming import rates
from convspark.streaming.requests import request_stream


@pytest.fixture(scope="module")
def planted(spark, sf01, tmp_path_factory):
    """A copy of the tables whose conversion label follows one categorical feature (made-up signal)."""
    root = tmp_path_factory.mktemp("planted")
    for name in ("feature_manifest", "scoring_requests"):
        shutil.copy(os.path.join(sf01, f"{name}.parquet"), root / f"{name}.parquet")
    rows = spark.read.parquet(os.path.join(sf01, "impressions.parquet"))
    signal = F.when(F.col("item_int_feats_5") % 3 == 0, F.lit(2)).otherwise(F.lit(0)).cast("int")
    rows.withColumn("label_type", signal).coalesce(1).write.parquet(str(root / "impressions.parquet"))
    return str(root)


def test_training_learns_a_planted_signal_and_registers_the_run(spark, planted, tmp_path):
    model_dir, registry = str(tmp_path / "model"), str(tmp_path / "registry")
    out = pm.train_conversion_model(spark, planted, model_dir, registry).first()
    assert out["n_train"] + out["n_valid"] == spark.read.parquet(os.path.join(planted, "impressions.parquet")).count()
    assert out["valid_auc"] > 0.9
    assert spark.read.parquet(registry).count() == 1
    audits = spark.read.parquet(os.path.join(model_dir, "audits")).collect()
    assert {r["check"] for r in audits} == {"label_rate", "time_split", "history_leak"}


def test_saved_model_scores_validation_rows_the_same_after_loading(spark, planted, tmp_path):
    model_dir = str(tmp_path / "model")
    first = {r["row_pos"]: r["logit"] for r in pm.fit_conversion_model(spark, planted, model_dir).collect()}
    model, manifest, settings = mdl.load(spark, model_dir)
    assert settings.policies and set(settings.policies) == {d.name for d in manifest.domains()}
    rows, _ = pm._split_rows(spark, planted, manifest)
    valid = mdl.featurize_for(rows.filter(F.col("split") == "valid"), manifest, settings, True, ["row_pos", "label"])
    rescored = {r["row_pos"]: r["logit"] for r in mdl.score(model, valid, manifest, settings, ["row_pos"]).collect()}
    assert rescored == pytest.approx(first)


def test_scoring_reuses_the_saved_model_per_row_and_per_user(spark, planted, tmp_path):
    model_dir = str(tmp_path / "model")
    pm.train_conversion_model(spark, planted, model_dir, str(tmp_path / "registry"))
    rows = pm.score_rows(spark, planted, model_dir, str(tmp_path / "rows")).collect()
    n = spark.read.parquet(os.path.join(planted, "scoring_requests.parquet")).count()
    assert sorted(r["row_pos"] for r in rows) == list(range(n))
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    users = {r["user_id"]: (r["score"], r["n_rows"]) for r in pm.score_users(spark, planted, model_dir, str(tmp_path / "users")).collect()}
    assert sum(v[1] for v in users.values()) == n
    streamed = {r["user_id"]: (r["score"], r["n_rows"]) for r in streams.stream_score_requests(spark, planted, str(tmp_path / "s"), model_dir).collect()}
    assert streamed.keys() == users.keys()
    for u, (score, count) in users.items():
        assert streamed[u][1] == count and streamed[u][0] == pytest.approx(score, rel=1e-9)


def test_request_features_stream_resumes_without_loss_or_repeats(spark, sf01, tmp_path):
    source = tmp_path / "requests"
    source.mkdir()
    shutil.copy(os.path.join(sf01, "scoring_requests.parquet"), source / "part-0.parquet")
    for name in ("feature_manifest",):
        shutil.copy(os.path.join(sf01, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    data_dir = str(tmp_path)
    os.rename(source, tmp_path / "scoring_requests.parquet")
    run = str(tmp_path / "run")
    n = spark.read.parquet(str(tmp_path / "scoring_requests.parquet")).count()
    assert streams.stream_featurize_requests(spark, data_dir, run).count() == n
    # a restart with nothing new reads nothing again
    assert streams.stream_featurize_requests(spark, data_dir, run).count() == n
    # a new file arriving is read once, after the restart
    shutil.copy(os.path.join(sf01, "scoring_requests.parquet"), tmp_path / "scoring_requests.parquet" / "part-1.parquet")
    out = streams.stream_featurize_requests(spark, data_dir, run)
    assert out.count() == 2 * n
    assert out.filter(F.col("label") != 0).count() == 0


def test_featurized_split_is_written_by_partition(spark, sf01, tmp_path):
    target = str(tmp_path / "featurized")
    out = pm.featurize_training_split(spark, sf01, target)
    assert sorted(n for n in os.listdir(target) if not n.startswith(".")) == ["_SUCCESS", "_manifest.json", "_settings.json", "split=train", "split=valid"]
    n = spark.read.parquet(os.path.join(sf01, "impressions.parquet")).count()
    assert out.count() == n and out.select("row_pos").distinct().count() == n


def test_padded_rows_are_not_sorted_to_write_them_by_split(spark, sf01, tmp_path, monkeypatch):
    target, written, write = str(tmp_path / "featurized"), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: written.append(self._df) or write(self, *args, **options))
    pm.featurize_training_split(spark, sf01, target)
    rows = written[-1]
    rows.createOrReplaceTempView("featurized_rows")
    columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    spark.sql(f"CREATE TABLE rows_by_split ({columns}) USING parquet PARTITIONED BY (split) LOCATION '{target}'")
    try:
        names = ", ".join([*(c for c in rows.columns if c != "split"), "split"])
        plan = spark.sql(f"EXPLAIN INSERT INTO rows_by_split SELECT {names} FROM featurized_rows").first()[0]
    finally:
        spark.sql("DROP TABLE rows_by_split")
        spark.catalog.dropTempView("featurized_rows")
    steps = [line.strip(" :+-").split(" ")[0] for line in plan.splitlines()]
    assert steps[steps.index("WriteFiles") + 1 :][:2] == ["Project", "Sort"]


def test_entity_rate_stream_counts_late_samples_and_resumes(spark, tmp_path):
    day = 86400
    schema = "user_id long, timestamp long, label_type int"
    folder = tmp_path / "impressions.parquet"
    run = tmp_path / "run"

    def add_file(name, rows, mtime):
        path = folder / name
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "staging" / name))
        part = next(p for p in (tmp_path / "staging" / name).iterdir() if p.name.endswith(".parquet"))
        folder.mkdir(exist_ok=True)
        shutil.copy(part, path)
        os.utime(path, (mtime, mtime))

    def run_stream():
        stream = request_stream(spark, str(folder), bytes_per_batch=1)
        rates.rates_stream(stream, str(run / "sink"), str(run / "checkpoint"))
        return {(r["user_id"], r["window_start"]): (r["n_samples"], r["n_clicks"], r["n_convs"])
                for r in rates.current_window_rates(spark, str(run / "sink")).collect()}

    add_file("a.parquet", [(1, 10 * day + 5, 2), (1, 10 * day + 9, 0), (2, 10 * day, None), (1, 9 * day + 1, 1)], 1_000_000)
    first = run_stream()
    assert first == {(1, 10 * day): (2, 1, 1), (2, 10 * day): (1, 0, 0), (1, 9 * day): (1, 1, 0)}
    assert run_stream() == first  # a restart with no new files changes nothing
    # a sample that comes a week late counts like any other, and so do files in nested folders
    add_file("b.parquet", [(1, 3 * day, 2), (1, 9 * day + 7, 2), (2, 10 * day + 1, 1)], 1_000_100)
    late = {(1, 3 * day): (1, 1, 1), (1, 10 * day): (2, 1, 1), (2, 10 * day): (2, 1, 0), (1, 9 * day): (2, 2, 1)}
    assert run_stream() == late
    (folder / "more").mkdir()
    add_file("c.parquet", [(3, 10 * day, 1)], 1_000_200)
    add_file("d.parquet", [(3, 10 * day, 0)], 1_000_300)
    os.rename(folder / "d.parquet", folder / "more" / "d.parquet")
    assert run_stream() == {**late, (3, 10 * day): (2, 1, 0)}
    assert len([p for p in (run / "sink").iterdir() if p.name.startswith("batch_id=")]) == 4
