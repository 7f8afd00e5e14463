"""Training and scoring jobs: split and featurize the samples, fit the conversion
classifier, evaluate and register the run, and score requests per row or per user.

A trained model lives in a model folder (by default below the shared work
folder, one per data folder) holding the fitted pipeline, the manifest, the
truncation policy voted on the training rows and the settings. Scoring jobs
load that folder; nothing is re-inferred from the scored data.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.scores import clamp_probability, lenient_probability, sigmoid
from convspark.manifest import Manifest
from convspark.operators import audits, metrics
from convspark.operators import model as mdl
from convspark.operators.splits import split_by_time
from convspark.plans import common
from convspark.plans.audits import VALID_BLOCKS_SQL
from convspark.session import checkpointed, work_path
from convspark.sources import sinks
from convspark.sources.samples import MissingInputError

ROW_POS = "row_pos"
LOG = logging.getLogger(__name__)
TRAIN_RUN = "train"


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """The model folder of a data folder below the shared work folder."""
    key = hashlib.sha256(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "models", key)


def _split_rows(spark: SparkSession, data_dir: str, m: Manifest) -> tuple[DataFrame, object]:
    """Sample rows read under the manifest (columns checked) with their time split attached."""
    rows = common.checked_samples(spark, data_dir, m, training=True)
    split = split_by_time(rows.select(ROW_POS, "timestamp"))
    return split.attach(rows), split


def _audit(spark: SparkSession, rows: DataFrame, split, m: Manifest, path: str) -> DataFrame:
    """Label-rate, time-split and history-leak audits of a training split, written to ``path``."""
    train = rows.filter(F.col("split") == "train")
    valid = rows.filter(F.col("split") == "valid")
    rate = audits.label_rate_check(train.select("label_type")).first()
    ts = audits.time_split_check(split).first()
    leaks = audits.history_leak_probe(valid.select("timestamp", *common.time_columns(m)), m).agg(F.sum("n_leaks")).first()[0]
    leaks = int(leaks or 0)
    report = spark.createDataFrame(
        [
            ("label_rate", float(rate["pos_rate"]), bool(rate["passed"])),
            ("time_split", float(ts["max_train_ts"] - ts["min_valid_ts"]), bool(ts["passed"])),
            ("history_leak", float(leaks), leaks == 0),
        ],
        "check string, value double, passed boolean",
    )
    report.coalesce(1).write.mode("overwrite").parquet(path)
    for r in report.collect():
        LOG.info("audit %s value=%s passed=%s", r["check"], r["value"], r["passed"])
    return report


def _fit(spark: SparkSession, data_dir: str, model_dir: str, positive_weight: float | None = None):
    """Split, audit, featurize and fit; save the model folder. Returns the pieces for evaluation."""
    m = common.manifest(spark, data_dir)
    rows, split = _split_rows(spark, data_dir, m)
    train_rows = rows.filter(F.col("split") == "train")
    policies = audits.infer_truncation_policy(train_rows.select(*common.time_columns(m)), m)
    settings = mdl.ModelSettings(policies=mdl.policies_dict(policies), positive_weight=positive_weight)
    _audit(spark, rows, split, m, os.path.join(model_dir, "audits"))
    # the fit, the validation scores and the row counts all read these sparse vectors; padded rows are never stored
    featurized = mdl.featurize_for(rows, m, settings, training=True, keep=[ROW_POS, "split"])
    vectors = checkpointed(mdl.vectors(featurized, m, settings, keep=[ROW_POS, "split", "label"]))
    model = mdl.fit(vectors.filter(F.col("split") == "train"), settings)
    mdl.save(model, model_dir, m, settings)
    preds = checkpointed(mdl.score_vectors(model, vectors.filter(F.col("split") == "valid"), keep=[ROW_POS, "label"]))
    return vectors, preds, settings


def fit_conversion_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         positive_weight: float | None = None) -> DataFrame:
    """Fit the classifier on the train split, save it, and return its validation predictions."""
    target = model_dir or default_model_dir(spark, data_dir)
    _, preds, _ = _fit(spark, data_dir, target, positive_weight)
    return preds.select(ROW_POS, F.col("label").cast("int").alias("label"), "logit")


def train_conversion_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                           registry: str | None = None, positive_weight: float | None = None) -> DataFrame:
    """End-to-end training: audited time split, fit, validation metrics, saved model, registry row."""
    target = model_dir or default_model_dir(spark, data_dir)
    vectors, preds, settings = _fit(spark, data_dir, target, positive_weight)
    counts = vectors.groupBy().agg(
        F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
        F.count_if(F.col("split") == "valid").cast("long").alias("n_valid"),
        F.avg(F.when(F.col("split") == "train", F.col("label").cast("double"))).alias("train_pos_rate"),
    )
    fin = metrics.finite_predictions(preds).withColumn("_g", F.lit(TRAIN_RUN))
    auc = metrics.roc_auc(fin, ["_g"]).select("_g", F.col("auc").alias("valid_auc"))
    ll = metrics.log_loss(fin, ["_g"]).select("_g", F.col("logloss").alias("valid_logloss"))
    quality = spark.createDataFrame([(TRAIN_RUN,)], "_g string").join(auc, "_g", "left").join(ll, "_g", "left").select(
        F.coalesce("valid_auc", F.lit(0.0)).alias("valid_auc"), F.coalesce("valid_logloss", F.lit(float("inf"))).alias("valid_logloss")
    )
    # both are one-row aggregates
    n, q = counts.first(), quality.first()
    config_hash = hashlib.sha256(settings.to_json().encode("utf-8")).hexdigest()[:16]
    out = spark.createDataFrame(
        [(n["n_train"], n["n_valid"], float(n["train_pos_rate"] or 0.0), float(q["valid_auc"]), float(q["valid_logloss"]))],
        "n_train bigint, n_valid bigint, train_pos_rate double, valid_auc double, valid_logloss double",
    )
    out.select(
        F.lit(uuid.uuid4().hex).alias("run_id"), F.lit(data_dir).alias("data_dir"),
        F.lit(target).alias("model_dir"), F.lit(config_hash).alias("config_hash"), "*",
        F.current_timestamp().alias("registered_at"),
    ).write.mode("append").parquet(registry or work_path(spark, "training_runs"))
    return out


# settings compared for the final model
CANDIDATES = [{"reg_param": reg, "positive_weight": weight} for reg in (1e-5, 1e-4, 1e-3) for weight in (None, 4.0)]
HOLDOUT_SHARE = (0.30, 0.32)
VALID_SHARE = 0.90


def _by_age(rows: DataFrame) -> DataFrame:
    """Each row's ``part`` by its place between the first and the last timestamp: ``holdout``, ``valid`` or ``train``."""
    first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    # with a single timestamp all rows are for training
    share = (F.col("timestamp") - F.lit(first)) / F.lit(max((last or 0) - (first or 0), 1))
    held = (share >= HOLDOUT_SHARE[0]) & (share < HOLDOUT_SHARE[1])
    return rows.withColumn("part", F.when(held, "holdout").when(share >= VALID_SHARE, "valid").otherwise("train"))


def select_final_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, registry: str | None = None,
                       candidates: Sequence[dict] = CANDIDATES) -> DataFrame:
    """Fit candidate settings, choose by a holdout that nothing was tuned on, and fit the chosen ones on all rows.

    All candidates learn from the same stored vectors of the training rows. The one with the lowest validation AUC is out; of the
    others, the best on the holdout wins. Each is registered with its settings and AUCs, and the final model is saved with its manifest,
    truncation policy and settings. Fails without training rows.
    """
    m = common.manifest(spark, data_dir)
    rows = _by_age(common.checked_samples(spark, data_dir, m, training=True))
    policies = audits.infer_truncation_policy(rows.where("part = 'train'").select(*common.time_columns(m)), m)
    settings = [mdl.ModelSettings(policies=mdl.policies_dict(policies), **c) for c in candidates]
    featurized = mdl.featurize_for(rows, m, settings[0], training=True, keep=[ROW_POS, "part"])
    vectors = checkpointed(mdl.vectors(featurized, m, settings[0], keep=[ROW_POS, "part", "label"]))
    counts = {r["part"]: r["count"] for r in vectors.groupBy("part").count().collect()}
    if not counts.get("train"):
        raise ValueError("no training rows to choose a model on")
    train, others = vectors.where("part = 'train'"), vectors.where("part != 'train'")
    scored = [
        mdl.score_vectors(mdl.fit(train, s), others, keep=["part", "label"]).withColumn("candidate", F.lit(i))
        for i, s in enumerate(settings, 1)
    ]
    found = metrics.roc_auc(reduce(DataFrame.unionByName, scored), ["candidate", "part"]).collect()
    aucs = {(r["candidate"], r["part"]): r["auc"] for r in found}
    # one row per candidate
    ranked = sorted((-aucs.get((i, "valid"), 0.0), i) for i in range(1, len(settings) + 1))
    ranks = {i: rank for rank, (_, i) in enumerate(ranked, 1)}
    chosen = min((i for i in ranks if ranks[i] < len(settings) or len(settings) == 1), key=lambda i: (-aucs.get((i, "holdout"), 0.0), ranks[i]))
    out = spark.createDataFrame(
        [
            (i, *(counts.get(part, 0) for part in ("train", "valid", "holdout")), aucs.get((i, "valid"), 0.0), aucs.get((i, "holdout"), 0.0),
             ranks[i], i == chosen)
            for i in sorted(ranks)
        ],
        "candidate int, n_train bigint, n_valid bigint, n_holdout bigint, valid_auc double, holdout_auc double, valid_rank int, chosen boolean",
    )
    target = model_dir or work_path(spark, "final_models", uuid.uuid4().hex)
    mdl.save(mdl.fit(vectors, settings[chosen - 1]), target, m, settings[chosen - 1])
    texts = spark.createDataFrame([(i, s.to_json()) for i, s in enumerate(settings, 1)], "candidate int, settings string")
    out.join(texts, "candidate").select(
        "*", F.lit(data_dir).alias("data_dir"), F.lit(target).alias("model_dir"), F.current_timestamp().alias("registered_at")
    ).write.mode("append").parquet(registry or work_path(spark, "model_candidates"))
    return out


def ensure_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """The model folder of ``data_dir``, trained first if it holds no saved model; a named folder must hold one."""
    target = model_dir or default_model_dir(spark, data_dir)
    if not sinks.path_exists(spark, os.path.join(target, "settings.json")):
        if model_dir:
            raise MissingInputError(f"no saved model in {model_dir}")
        train_conversion_model(spark, data_dir, target)
    return target


def _scored_requests(spark: SparkSession, data_dir: str, model_dir: str | None, keep: list[str]) -> DataFrame:
    model, m, settings = mdl.load(spark, ensure_model(spark, data_dir, model_dir))
    rows = common.checked_samples(spark, data_dir, m, table=common.REQUESTS, training=False)
    featurized = mdl.featurize_for(rows, m, settings, training=False, keep=keep)
    return mdl.score(model, featurized, m, settings, keep=keep)


def score_samples(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Logit and probability of every scoring request under the saved model and manifest."""
    scored = _scored_requests(spark, data_dir, model_dir, [ROW_POS])
    return scored.select(ROW_POS, "logit", sigmoid(F.col("logit")).alias("prob"))


def _fresh(spark: SparkSession, what: str) -> str:
    return work_path(spark, what, uuid.uuid4().hex)


def user_scores(scored: DataFrame) -> DataFrame:
    """Mean probability per user (decimal text) with its row count, clamped; fails on empty or non-finite.

    The per-user table is checkpointed, so the check, the document writer and
    the caller read it instead of scoring every request again.
    """
    raw = checkpointed(scored.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
        F.avg(sigmoid(F.col("logit"))).alias("score"), F.count(F.lit(1)).alias("n_rows")
    ))
    metrics.check_scores_finite(raw)
    return raw.select("user_id", clamp_probability(F.col("score")).alias("score"), "n_rows")


def score_users(spark: SparkSession, data_dir: str, model_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Mean conversion probability per user over all scoring requests, written as a predictions document."""
    scores = user_scores(_scored_requests(spark, data_dir, model_dir, ["user_id"]))
    target = path or _fresh(spark, "user_predictions")
    sinks.write_user_predictions(scores, target)
    return scores


def score_rows(spark: SparkSession, data_dir: str, model_dir: str | None = None, path: str | None = None) -> DataFrame:
    """One leniently repaired probability per scoring request, written in source order."""
    scored = _scored_requests(spark, data_dir, model_dir, [ROW_POS, "user_id", "item_id"])
    # the writer samples its rows before it orders them, so they are scored first
    out = checkpointed(scored.select(ROW_POS, "user_id", "item_id", lenient_probability(F.col("logit")).alias("score")))
    target = path or _fresh(spark, "row_predictions")
    sinks.write_row_predictions(out, target)
    return sinks.read_row_predictions(spark, target)


def featurize_training_split(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Time split plus full featurization of every sample, written partitioned by split.

    The truncation policy is voted on train rows only and saved with the
    manifest beside the data (``_manifest.json``, ``_settings.json``, which
    Parquet readers skip).
    """
    m = common.manifest(spark, data_dir)
    rows, _ = _split_rows(spark, data_dir, m)
    train_rows = rows.filter(F.col("split") == "train")
    policies = audits.infer_truncation_policy(train_rows.select(*common.time_columns(m)), m)
    settings = mdl.ModelSettings(policies=mdl.policies_dict(policies))
    # writing by split needs each task's rows in its order: sorted before they are padded, they take far less memory
    # (coalesce, because the writer would sort again by a column that may be null)
    ordered = rows.withColumn("split", F.coalesce("split", F.lit(""))).sortWithinPartitions("split")
    featurized = mdl.featurize_for(ordered, m, settings, training=True, keep=[ROW_POS, "split"])
    target = path or _fresh(spark, "featurized")
    featurized.write.partitionBy("split").parquet(target)
    sinks.write_text(spark, os.path.join(target, "_manifest.json"), m.to_json())
    sinks.write_text(spark, os.path.join(target, "_settings.json"), settings.to_json())
    back = spark.read.parquet(target)
    return back.select(ROW_POS, "split", "label", *[f"{d.name}_len" for d in m.domains()])


FEATURIZE_TRAINING_SPLIT_SQL = VALID_BLOCKS_SQL + """
SELECT r.row_pos, s.split, CASE WHEN r.label_type = 2 THEN 1 ELSE 0 END::INTEGER AS label,
       least(greatest(coalesce(len(domain_a_seq_38), 0), coalesce(len(domain_a_seq_40), 0)), 256)::INTEGER AS seq_a_len,
       least(greatest(coalesce(len(domain_b_seq_66), 0), coalesce(len(domain_b_seq_68), 0)), 256)::INTEGER AS seq_b_len,
       least(greatest(coalesce(len(domain_c_seq_28), 0), coalesce(len(domain_c_seq_29), 0)), 512)::INTEGER AS seq_c_len,
       least(coalesce(len(domain_d_seq_25), 0), 512)::INTEGER AS seq_d_len
FROM r JOIN s ON r.row_pos // 1000 = s.block_id
"""
