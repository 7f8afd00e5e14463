"""Evaluation jobs over stored validation predictions of training runs:
score repair, exact AUC, losses, early stopping, run registry, per-user
scores and prediction sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.scores import clamp_probability, lenient_probability, sigmoid, strict_probability
from convspark.operators import metrics
from convspark.plans import common
from convspark.session import checkpointed, work_path
from convspark.sources import sinks

ROW_POS = "row_pos"


def _predictions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return common.samples(spark, data_dir, columns, table=common.PREDICTIONS)


def _finite(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return metrics.finite_predictions(common.read_table(spark, data_dir, common.PREDICTIONS).select(*columns))


def _every_step(spark: SparkSession, data_dir: str, found: DataFrame, **missing: float) -> DataFrame:
    """``found`` for every (run, step) with predictions, finite or not."""
    return metrics.every_group(common.read_table(spark, data_dir, common.PREDICTIONS), found, **missing)


def filter_finite_scores(spark: SparkSession, data_dir: str, nan_only: bool = False) -> DataFrame:
    """Prediction rows with a finite logit (or, leniently, a non-NaN one), positions kept."""
    rows = _predictions(spark, data_dir, ["run_id", "step", "label", "logit"])
    return metrics.finite_predictions(rows, nan_only=nan_only)


FILTER_FINITE_SCORES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER () - 1 AS row_pos, run_id, step, label, logit FROM run_predictions
) WHERE NOT isnan(logit) AND NOT isinf(logit)
"""


def sanitize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient and strict probabilities of each prediction row."""
    rows = _predictions(spark, data_dir, ["logit"])
    z = F.col("logit")
    return rows.select(ROW_POS, lenient_probability(z).alias("lenient"), strict_probability(z).alias("strict"))


SANITIZE_SCORES_SQL = """
WITH f AS (SELECT row_number() OVER () - 1 AS row_pos, logit, 1 / (1 + exp(-logit)) AS p FROM run_predictions)
SELECT row_pos,
       CASE WHEN isnan(logit) THEN 0.0 ELSE p END AS lenient,
       CASE WHEN isnan(p) OR isinf(p) THEN NULL ELSE least(greatest(p, 1e-7), 1 - 1e-7) END AS strict
FROM f
"""


def logit_to_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic probability of each stored logit."""
    rows = _predictions(spark, data_dir, ["logit"])
    return rows.select(ROW_POS, sigmoid(F.col("logit")).alias("prob"))


LOGIT_TO_PROBABILITY_SQL = """
SELECT row_number() OVER () - 1 AS row_pos, 1 / (1 + exp(-logit)) AS prob FROM run_predictions
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC per (run, step) over finite logits."""
    fin = _finite(spark, data_dir, ["run_id", "step", "label", "logit"])
    return _every_step(spark, data_dir, metrics.roc_auc(fin).select("run_id", "step", "auc"), auc=0.0)


# brute-force pair count, the definition itself
ROC_AUC_SQL = """
WITH f AS (SELECT run_id, step, label, logit FROM run_predictions WHERE NOT isnan(logit) AND NOT isinf(logit)),
g AS (SELECT run_id, step, count(*) FILTER (WHERE label = 1 AND NOT isnan(logit) AND NOT isinf(logit)) AS p,
             count(*) FILTER (WHERE label = 0 AND NOT isnan(logit) AND NOT isinf(logit)) AS n
      FROM run_predictions GROUP BY 1, 2),
w AS (
  SELECT a.run_id, a.step,
         sum(CASE WHEN a.logit > b.logit THEN 1.0 WHEN a.logit = b.logit THEN 0.5 ELSE 0.0 END) AS wins
  FROM f a JOIN f b ON a.run_id = b.run_id AND a.step = b.step AND a.label = 1 AND b.label = 0
  GROUP BY 1, 2)
SELECT g.run_id, g.step, CASE WHEN g.p = 0 OR g.n = 0 THEN 0.0 ELSE coalesce(w.wins, 0) / (g.p * g.n) END AS auc
FROM g LEFT JOIN w USING (run_id, step)
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clamped log loss per (run, step)."""
    fin = _finite(spark, data_dir, ["run_id", "step", "label", "logit"])
    return _every_step(spark, data_dir, metrics.log_loss(fin), logloss=float("inf"))


LOG_LOSS_SQL = """
WITH f AS (SELECT run_id, step, label::DOUBLE AS y,
                  least(greatest(1 / (1 + exp(-logit)), 1e-7), 1 - 1e-7) AS q,
                  NOT isnan(logit) AND NOT isinf(logit) AS ok
           FROM run_predictions)
SELECT run_id, step,
       CASE WHEN count(*) FILTER (WHERE ok AND y = 1) = 0 OR count(*) FILTER (WHERE ok AND y <> 1) = 0 THEN 'Infinity'::DOUBLE
            ELSE avg(-(y * ln(q) + (1 - y) * ln(1 - q))) FILTER (WHERE ok) END AS logloss
FROM f GROUP BY run_id, step
"""


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unclamped cross-entropy from logits per (run, step)."""
    return _every_step(spark, data_dir, metrics.bce_loss(_finite(spark, data_dir, ["run_id", "step", "label", "logit"])))


BCE_LOSS_SQL = """
SELECT run_id, step,
       avg(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))) FILTER (WHERE NOT isnan(logit) AND NOT isinf(logit)) AS bce
FROM run_predictions GROUP BY run_id, step
"""


def focal_loss(spark: SparkSession, data_dir: str, alpha: float = 0.25, gamma: float = 2.0) -> DataFrame:
    """Mean and summed sigmoid focal loss per (run, step)."""
    fin = _finite(spark, data_dir, ["run_id", "step", "label", "logit"])
    return _every_step(spark, data_dir, metrics.focal_loss(fin, alpha=alpha, gamma=gamma), sum_loss=0.0)


FOCAL_LOSS_SQL = """
WITH f AS (SELECT run_id, step, label AS y, logit AS z, 1 / (1 + exp(-logit)) AS p,
                  NOT isnan(logit) AND NOT isinf(logit) AS ok FROM run_predictions),
t AS (SELECT run_id, step, ok,
             (CASE WHEN y = 1 THEN 0.25 ELSE 0.75 END)
             * pow(1 - CASE WHEN y = 1 THEN p ELSE 1 - p END, 2)
             * (greatest(z, 0) - z * y + ln(1 + exp(-abs(z)))) AS loss FROM f)
SELECT run_id, step, avg(loss) FILTER (WHERE ok) AS mean_loss, coalesce(sum(loss) FILTER (WHERE ok), 0) AS sum_loss
FROM t GROUP BY run_id, step
"""


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, step): kept and dropped rows, exact AUC, clamped log loss and cross-entropy."""
    rows = common.read_table(spark, data_dir, common.PREDICTIONS).select("run_id", "step", "label", "logit")
    return metrics.evaluate(rows)


# the per-metric reference SQL above, joined to the row counts of every (run, step) present
EVALUATE_RUNS_SQL = (
    """
WITH a AS (SELECT run_id, step,
                  (count(*) FILTER (WHERE NOT isnan(logit) AND NOT isinf(logit)))::BIGINT AS n_rows,
                  (count(*) FILTER (WHERE isnan(logit) OR isinf(logit)))::BIGINT AS n_dropped
           FROM run_predictions GROUP BY run_id, step),
auc AS ("""
    + ROC_AUC_SQL
    + """),
ll AS ("""
    + LOG_LOSS_SQL
    + """),
bce AS ("""
    + BCE_LOSS_SQL
    + """)
SELECT a.run_id, a.step, a.n_rows, a.n_dropped,
       coalesce(auc.auc, 0.0) AS auc, coalesce(ll.logloss, 'Infinity'::DOUBLE) AS logloss, bce.bce
FROM a LEFT JOIN auc USING (run_id, step) LEFT JOIN ll USING (run_id, step) LEFT JOIN bce USING (run_id, step)
"""
)


def select_best_step(spark: SparkSession, data_dir: str, patience: int = 5, delta: float = 0.0) -> DataFrame:
    """Per run, the best step by AUC and the step where early stopping halts."""
    return metrics.select_best_step(roc_auc(spark, data_dir), patience, delta)


# With delta 0 the best AUC so far is the running maximum, so a step improves when it beats every
# earlier step; misses count the steps since the last improvement.
SELECT_BEST_STEP_SQL = (
    """
WITH a AS ("""
    + ROC_AUC_SQL
    + """),
b AS (SELECT run_id, step, auc,
             max(auc) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM a),
c AS (SELECT *, (prev_best IS NULL OR auc > prev_best) AS improves FROM b),
d AS (SELECT *, sum(CASE WHEN improves THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS grp
      FROM c),
e AS (SELECT *, row_number() OVER (PARTITION BY run_id, grp ORDER BY step) - 1 AS misses FROM d),
s AS (SELECT run_id, min(step) FILTER (WHERE misses >= 5) AS stop_step FROM e GROUP BY run_id),
bst AS (SELECT e.run_id, max(e.step) AS best_step FROM e JOIN s USING (run_id)
        WHERE e.improves AND (s.stop_step IS NULL OR e.step <= s.stop_step) GROUP BY e.run_id)
SELECT bst.run_id, bst.best_step::INTEGER AS best_step, e.auc AS best_auc, s.stop_step::INTEGER AS stop_step
FROM bst JOIN s USING (run_id) JOIN e ON e.run_id = bst.run_id AND e.step = bst.best_step
"""
)


def compare_runs(spark: SparkSession, data_dir: str, patience: int = 5, delta: float = 0.0, registry: str | None = None) -> DataFrame:
    """Registry rows per run (best AUC, its log loss and step, seed, config hash), appended to the registry.

    The registry is a Parquet table in the shared work folder unless given.
    """
    preds = common.read_table(spark, data_dir, common.PREDICTIONS).select("run_id", "step", "label", "logit")
    configs = common.read_table(spark, data_dir, common.RUN_CONFIGS)
    rows = metrics.compare_runs(preds, configs, patience, delta)
    target = registry or work_path(spark, "run_comparisons")
    rows.withColumn("registered_at", F.current_timestamp()).write.mode("append").parquet(target)
    return rows


def aggregate_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability per (run, step, user) over finite logits, with its row count."""
    fin = _finite(spark, data_dir, ["run_id", "step", "user_id", "logit"]).withColumn("prob", sigmoid(F.col("logit")))
    return metrics.user_scores(fin)


AGGREGATE_USER_SCORES_SQL = """
SELECT run_id, step, user_id::VARCHAR AS user_id,
       least(greatest(avg(1 / (1 + exp(-logit))), 1e-7), 1 - 1e-7) AS score,
       count(*)::BIGINT AS n_rows, count(*) > 1 AS multi
FROM run_predictions WHERE NOT isnan(logit) AND NOT isinf(logit)
GROUP BY run_id, step, user_id
"""


def aggregate_user_scores_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, step, user): the maximum probability and that of the latest row."""
    rows = _predictions(spark, data_dir, ["run_id", "step", "user_id", "timestamp", "logit"])
    fin = metrics.finite_predictions(rows).withColumn("prob", sigmoid(F.col("logit")))
    return metrics.user_scores_by(fin)


AGGREGATE_USER_SCORES_BY_SQL = """
WITH f AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM run_predictions),
k AS (SELECT *, 1 / (1 + exp(-logit)) AS p FROM f WHERE NOT isnan(logit) AND NOT isinf(logit))
SELECT run_id, step, user_id::VARCHAR AS user_id,
       least(greatest(max(p), 1e-7), 1 - 1e-7) AS max_score,
       least(greatest(arg_max(p, ("timestamp", row_pos)), 1e-7), 1 - 1e-7) AS last_score
FROM k GROUP BY run_id, step, user_id
"""


def choose_score_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, at its best step, whether users are best scored by the mean, the highest or the latest of their probabilities."""
    best = checkpointed(select_best_step(spark, data_dir).select("run_id", F.col("best_step").alias("step")))
    rows = _predictions(spark, data_dir, ["run_id", "step", "user_id", "timestamp", "label", "logit"])
    fin = metrics.finite_predictions(rows).withColumn("prob", sigmoid(F.col("logit")))
    found = metrics.score_aggregations(fin.join(best, ["run_id", "step"]))
    none = {"n_rows": 0, "auc_mean": 0.0, "auc_max": 0.0, "auc_last": 0.0, "chosen": "mean"}
    # a run without a finite score keeps its row
    return best.join(found, "run_id", "left").fillna(none).select(
        "run_id", "step", "n_rows", "auc_mean", "auc_max", "auc_last", "chosen"
    )


# every row takes its user's score; pairs of a positive and a negative row are then compared one by one
CHOOSE_SCORE_AGGREGATION_SQL = (
    """
WITH best AS ("""
    + SELECT_BEST_STEP_SQL
    + """),
f AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM run_predictions),
k AS (SELECT f.*, 1 / (1 + exp(-logit)) AS p FROM f JOIN best ON f.run_id = best.run_id AND f.step = best.best_step
      WHERE NOT isnan(logit) AND NOT isinf(logit)),
u AS (SELECT run_id, user_id, round(avg(p), 9) AS mean, round(max(p), 9) AS max, round(arg_max(p, ("timestamp", row_pos)), 9) AS last
      FROM k GROUP BY run_id, user_id),
r AS (SELECT run_id, label, u.mean, u.max, u.last FROM k JOIN u USING (run_id, user_id)),
w AS (SELECT a.run_id,
             avg(CASE WHEN a.mean > b.mean THEN 1 WHEN a.mean = b.mean THEN 0.5 ELSE 0 END) AS mean,
             avg(CASE WHEN a.max > b.max THEN 1 WHEN a.max = b.max THEN 0.5 ELSE 0 END) AS max,
             avg(CASE WHEN a.last > b.last THEN 1 WHEN a.last = b.last THEN 0.5 ELSE 0 END) AS last
      FROM r a JOIN r b ON a.run_id = b.run_id AND a.label = 1 AND b.label = 0 GROUP BY a.run_id),
n AS (SELECT run_id, count(*) AS n FROM k GROUP BY run_id)
SELECT best.run_id, best.best_step AS step, coalesce(n.n, 0) AS n_rows,
       coalesce(w.mean, 0) AS auc_mean, coalesce(w.max, 0) AS auc_max, coalesce(w.last, 0) AS auc_last,
       CASE WHEN coalesce(greatest(round(w.max - w.mean, 9), round(w.last - w.mean, 9)) >= 0.002, false)
            THEN CASE WHEN round(w.last - w.max, 9) > 0 THEN 'last' ELSE 'max' END ELSE 'mean' END AS chosen
FROM best LEFT JOIN w USING (run_id) LEFT JOIN n USING (run_id)
"""
)


def _fresh(spark: SparkSession, what: str) -> str:
    return work_path(spark, what, uuid.uuid4().hex)


# every run with predictions, its best step as above, and the log loss of that step
COMPARE_RUNS_SQL = (
    """
WITH b AS ("""
    + SELECT_BEST_STEP_SQL
    + """),
ll AS ("""
    + LOG_LOSS_SQL
    + """)
SELECT b.run_id, b.best_step, b.best_auc, ll.logloss, c.seed, left(sha256(c.config), 16) AS config_hash
FROM b LEFT JOIN ll ON ll.run_id = b.run_id AND ll.step = b.best_step
LEFT JOIN run_configs c ON c.run_id = b.run_id
"""
)


def write_user_predictions(
    spark: SparkSession, data_dir: str, run_id: str = "r0316-base-bs256", step: int = 8, path: str | None = None
) -> DataFrame:
    """Publish one run step's mean probability per user as a predictions document; read it back."""
    fin = _finite(spark, data_dir, ["run_id", "step", "user_id", "logit"]).filter(
        (F.col("run_id") == F.lit(run_id)) & (F.col("step") == F.lit(step))
    )
    raw = fin.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
        F.avg(sigmoid(F.col("logit"))).alias("score")
    )
    metrics.check_scores_finite(raw)
    scores = raw.select("user_id", clamp_probability(F.col("score")).alias("score"))
    target = path or _fresh(spark, "user_predictions")
    sinks.write_user_predictions(scores, target)
    return sinks.read_user_predictions(spark, target)


WRITE_USER_PREDICTIONS_SQL = """
SELECT user_id::VARCHAR AS user_id, least(greatest(avg(1 / (1 + exp(-logit))), 1e-7), 1 - 1e-7) AS score
FROM run_predictions
WHERE run_id = 'r0316-base-bs256' AND step = 8 AND NOT isnan(logit) AND NOT isinf(logit)
GROUP BY user_id
"""


def write_row_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one leniently repaired probability per prediction row in source order; read it back."""
    rows = _predictions(spark, data_dir, ["run_id", "step", "user_id", "item_id", "logit"])
    out = rows.select(ROW_POS, "run_id", "step", "user_id", "item_id", lenient_probability(F.col("logit")).alias("score"))
    target = path or _fresh(spark, "row_predictions")
    sinks.write_row_predictions(out, target)
    return sinks.read_row_predictions(spark, target)



WRITE_ROW_PREDICTIONS_SQL = """
SELECT row_number() OVER () - 1 AS row_pos, run_id, step, user_id, item_id,
       CASE WHEN isnan(logit) THEN 0.0 ELSE 1 / (1 + exp(-logit)) END AS score
FROM run_predictions
"""
