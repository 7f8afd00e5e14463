"""Evaluation of stored predictions: finite filtering, exact ROC-AUC, losses,
early-stopping step selection, run comparison and per-user scores.

Exact AUC needs, for each score, the number of negatives scored below it.
Predictions are first collapsed to one row per distinct (group, score) with
positive and negative counts (a partial + final aggregate), and the running
count of negatives is computed with range-partitioned running totals, so a
(run, step) holding most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.functions.scores import (
    EPS,
    bce_with_logits,
    clamp_probability,
    focal_term,
    is_finite,
    log_loss_term,
    sigmoid,
)
from convspark.operators.ordered import running_totals

RUN_STEP = ("run_id", "step")
INF = float("inf")


class ScoreError(ValueError):
    """Raised on empty selections or non-finite scores where the output must be clean."""


def finite_predictions(preds: DataFrame, score_col: str = "logit", nan_only: bool = False) -> DataFrame:
    """Rows whose score is finite (or, with ``nan_only``, not NaN)."""
    z = F.col(score_col)
    return preds.filter(~F.isnan(z) if nan_only else is_finite(z))


def roc_auc(preds: DataFrame, group_cols: Sequence[str] = RUN_STEP, score_col: str = "logit", label_col: str = "label") -> DataFrame:
    """Exact ROC-AUC per group; ties count half; 0.0 when a class is missing.

    Expects finite scores. Returns ``group_cols``, ``auc``, ``n_pos``, ``n_neg``.
    """
    group_cols = list(group_cols)
    y = F.col(label_col)
    # -0.0 and 0.0 are one score
    score = (F.col(score_col) + F.lit(0.0)).alias("_score")
    per_score = preds.groupBy(*[F.col(c) for c in group_cols], score).agg(
        F.count_if(y == 1).cast("long").alias("_pos"), F.count_if(y == 0).cast("long").alias("_neg")
    )
    return _auc_of_counts(per_score, group_cols)


def _auc_of_counts(per_score: DataFrame, group_cols: list[str]) -> DataFrame:
    """The AUC per group from its positives ``_pos`` and negatives ``_neg`` at each distinct ``_score``."""
    ranked = running_totals(per_score, group_cols, ["_score"], sum_cols=["_neg"])
    pairs = F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg").cast("double") / 2.0)
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(pairs).alias("_wins"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg")
    )
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(0.0)).otherwise(
        F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    )
    return agg.select(*group_cols, auc.alias("auc"), "n_pos", "n_neg")


def log_loss(preds: DataFrame, group_cols: Sequence[str] = RUN_STEP, score_col: str = "logit", label_col: str = "label") -> DataFrame:
    """Mean clamped log loss per group; +infinity with no rows or a single label value."""
    p = sigmoid(F.col(score_col))
    y = F.col(label_col)
    agg = preds.groupBy(*group_cols).agg(
        F.avg(log_loss_term(p, y)).alias("_ll"), F.count_if(y == 1).alias("_p"), F.count_if(y != 1).alias("_n")
    )
    ll = F.when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(INF)).otherwise(F.col("_ll"))
    return agg.select(*group_cols, ll.alias("logloss"))


def bce_loss(preds: DataFrame, group_cols: Sequence[str] = RUN_STEP, score_col: str = "logit", label_col: str = "label") -> DataFrame:
    """Mean unclamped cross-entropy from logits per group."""
    return preds.groupBy(*group_cols).agg(F.avg(bce_with_logits(F.col(score_col), F.col(label_col))).alias("bce"))


def focal_loss(
    preds: DataFrame,
    group_cols: Sequence[str] = RUN_STEP,
    alpha: float = 0.25,
    gamma: float = 2.0,
    score_col: str = "logit",
    label_col: str = "label",
) -> DataFrame:
    """Mean and summed sigmoid focal loss per group."""
    term = focal_term(F.col(score_col), F.col(label_col), alpha, gamma)
    return preds.groupBy(*group_cols).agg(F.avg(term).alias("mean_loss"), F.sum(term).alias("sum_loss"))


def evaluate(preds: DataFrame, group_cols: Sequence[str] = RUN_STEP, score_col: str = "logit", label_col: str = "label") -> DataFrame:
    """Per group: kept and dropped rows, AUC, clamped log loss and logit cross-entropy."""
    group_cols = list(group_cols)
    z, y = F.col(score_col), F.col(label_col)
    fin = is_finite(z)
    p = sigmoid(z)
    base = preds.groupBy(*group_cols).agg(
        F.count_if(fin).cast("long").alias("n_rows"),
        F.count_if(~fin).cast("long").alias("n_dropped"),
        F.avg(F.when(fin, log_loss_term(p, y))).alias("_ll"),
        F.count_if(fin & (y == 1)).alias("_p"),
        F.count_if(fin & (y != 1)).alias("_n"),
        F.avg(F.when(fin, bce_with_logits(z, y))).alias("bce"),
    )
    aucs = roc_auc(preds.filter(fin), group_cols, score_col, label_col).select(*group_cols, "auc")
    out = base.join(aucs, group_cols, "left")
    ll = F.when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(INF)).otherwise(F.col("_ll"))
    return out.select(
        *group_cols, "n_rows", "n_dropped", F.coalesce("auc", F.lit(0.0)).alias("auc"), ll.alias("logloss"), "bce"
    )


def every_group(preds: DataFrame, found: DataFrame, group_cols: Sequence[str] = RUN_STEP, **missing: float) -> DataFrame:
    """``found`` with a row for each group of ``preds``: one without usable rows gets ``missing``, else nulls."""
    group_cols = list(group_cols)
    out = preds.select(*group_cols).distinct().join(found, group_cols, "left")
    return out.fillna(missing).select(*found.columns) if missing else out.select(*found.columns)


def select_best_step(aucs: DataFrame, patience: int = 5, delta: float = 0.0, run_col: str = "run_id", step_col: str = "step") -> DataFrame:
    """Early stopping per run over its steps in ascending order.

    The first step sets the best; a later step improves if ``auc > best +
    delta`` (resetting the miss counter), otherwise the counter rises; the
    walk stops at the step where the counter reaches ``patience``. The fold
    runs over each run's list of per-step AUCs, one entry per evaluated step.
    """
    steps = aucs.groupBy(run_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(step_col).alias("step"), F.col("auc").alias("auc")))).alias("_steps")
    )
    init = F.struct(
        F.lit(None).cast("double").alias("best"),
        F.lit(None).cast("int").alias("best_step"),
        F.lit(0).alias("misses"),
        F.lit(None).cast("int").alias("stop_step"),
    )

    def fold(acc, s):
        stopped = acc["stop_step"].isNotNull()
        improves = acc["best"].isNull() | (s["auc"] > acc["best"] + F.lit(delta))
        misses = F.when(improves, F.lit(0)).otherwise(acc["misses"] + 1)
        return F.when(stopped, acc).otherwise(
            F.struct(
                F.when(improves, s["auc"]).otherwise(acc["best"]).alias("best"),
                F.when(improves, s["step"].cast("int")).otherwise(acc["best_step"]).alias("best_step"),
                misses.alias("misses"),
                F.when(misses >= F.lit(patience), s["step"].cast("int")).otherwise(F.lit(None).cast("int")).alias(
                    "stop_step"
                ),
            )
        )

    walked = steps.select(run_col, F.aggregate("_steps", init, fold).alias("_w"))
    return walked.select(
        run_col,
        F.col("_w.best_step").alias("best_step"),
        F.col("_w.best").alias("best_auc"),
        F.col("_w.stop_step").alias("stop_step"),
    )


def config_hash(config: str = "config") -> F.Column:
    """First 16 lowercase hex digits of the SHA-256 of the config text's UTF-8 bytes."""
    return F.substring(F.sha2(F.col(config).cast("string"), 256), 1, 16)


def compare_runs(preds: DataFrame, configs: DataFrame, patience: int = 5, delta: float = 0.0) -> DataFrame:
    """One registry row per run with predictions: best step and AUC, its log loss, seed, config hash."""
    fin = finite_predictions(preds)
    best = select_best_step(every_group(preds, roc_auc(fin), auc=0.0), patience, delta)
    losses = every_group(preds, log_loss(fin), logloss=INF).select(F.col("run_id").alias("_l_run"), F.col("step").alias("_l_step"), "logloss")
    cfg = configs.select("run_id", F.col("seed").cast("long").alias("seed"), config_hash().alias("config_hash"))
    on = (F.col("run_id") == F.col("_l_run")) & (F.col("best_step") == F.col("_l_step"))
    out = best.join(losses, on, "left").select("run_id", "best_step", "best_auc", "logloss")
    return out.join(cfg, "run_id", "left").select("run_id", "best_step", "best_auc", "logloss", "seed", "config_hash")


def user_scores(preds: DataFrame, group_cols: Sequence[str] = RUN_STEP, user_col: str = "user_id", prob_col: str = "prob") -> DataFrame:
    """Mean probability per (group, user as decimal text), clamped, with the row count."""
    user = F.col(user_col).cast("string").alias("user_id")
    agg = preds.groupBy(*group_cols, user).agg(F.avg(prob_col).alias("_mean"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        *group_cols,
        "user_id",
        clamp_probability(F.col("_mean")).alias("score"),
        "n_rows",
        (F.col("n_rows") > 1).alias("multi"),
    )


def user_scores_by(preds: DataFrame, group_cols: Sequence[str] = RUN_STEP, user_col: str = "user_id", prob_col: str = "prob") -> DataFrame:
    """Per (group, user): the largest probability and that of the latest (timestamp, row_pos) row."""
    user = F.col(user_col).cast("string").alias("user_id")
    agg = preds.groupBy(*group_cols, user).agg(
        F.max(prob_col).alias("_max"), F.max_by(prob_col, F.struct("timestamp", "row_pos")).alias("_last")
    )
    return agg.select(
        *group_cols,
        "user_id",
        clamp_probability(F.col("_max")).alias("max_score"),
        clamp_probability(F.col("_last")).alias("last_score"),
    )


def score_aggregations(preds: DataFrame, group: str = "run_id", margin: float = 0.002) -> DataFrame:
    """Per group, the AUC of its rows if each takes its user's mean, highest or latest ``prob``, and which of these to use.

    ``preds`` also has ``user_id``, ``timestamp``, ``row_pos`` and ``label``. Scores and differences of AUCs count to nine decimals. The
    mean is ``chosen`` unless another is better by ``margin``; then the better one is, the highest on a tie. A user's rows have one score, so
    they are only counted, never given their score back one by one.
    """
    y = F.col("label")
    users = preds.groupBy(group, "user_id").agg(
        F.avg("prob").alias("mean"), F.max("prob").alias("max"), F.max_by("prob", F.struct("timestamp", "row_pos")).alias("last"),
        F.count("*").alias("n"), F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"),
    )
    kinds = ("mean", "max", "last")
    scores = F.explode(F.array(*(F.struct(F.lit(k).alias("_kind"), (F.round(k, 9) + F.lit(0.0)).alias("_score")) for k in kinds)))
    per_score = users.select(group, scores.alias("s"), "pos", "neg").groupBy(group, "s._kind", "s._score").agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg")
    )
    aucs = _auc_of_counts(per_score, [group, "_kind"]).groupBy(group).agg(
        *(F.max(F.when(F.col("_kind") == k, F.col("auc"))).alias(f"auc_{k}") for k in kinds)
    )

    def gain(kind: str, over: str) -> Column:
        return F.round(F.col(f"auc_{kind}") - F.col(f"auc_{over}"), 9)

    best = F.when(gain("last", "max") > 0, "last").otherwise("max")
    better = F.greatest(gain("max", "mean"), gain("last", "mean")) >= margin
    return users.groupBy(group).agg(F.sum("n").alias("n_rows")).join(aucs, group).select(
        group, "n_rows", *(f"auc_{k}" for k in kinds), F.when(better, best).otherwise("mean").alias("chosen")
    )


def check_scores_finite(scores: DataFrame, score_col: str = "score") -> None:
    """Fail on an empty table or any non-finite score (one aggregate)."""
    r = scores.agg(F.count(F.lit(1)).alias("n"), F.count_if(~is_finite(F.col(score_col))).alias("bad")).first()
    if r["n"] == 0:
        raise ScoreError("no scores to publish")
    if r["bad"]:
        raise ScoreError(f"{r['bad']} non-finite scores")


__all__ = [
    "EPS",
    "bce_loss",
    "check_scores_finite",
    "compare_runs",
    "evaluate",
    "finite_predictions",
    "focal_loss",
    "log_loss",
    "roc_auc",
    "select_best_step",
    "user_scores",
    "user_scores_by",
]
