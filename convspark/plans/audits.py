"""Audit jobs over the sample tables: label balance, vocabulary overflow and drift,
split monotonicity, history leakage, stored history order and id formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.manifest import DEFAULT_MAX_LENS, Manifest
from convspark.operators import audits
from convspark.operators.splits import BLOCK_ROWS, VALID_RATIO, split_by_time
from convspark.plans import common


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label_type and in total."""
    return audits.label_distribution(common.read_table(spark, data_dir, common.SAMPLES).select("label_type"))


LABEL_DISTRIBUTION_SQL = """
SELECT label_type::INTEGER AS label_type, false AS is_total, count(*)::BIGINT AS n FROM impressions GROUP BY label_type
UNION ALL
SELECT NULL::INTEGER, true, count(*)::BIGINT FROM impressions
"""


def label_rate_check(spark: SparkSession, data_dir: str, min_rate: float = 0.001, max_rate: float = 0.10) -> DataFrame:
    """Whether the conversion rate of the sample table lies in a sane band."""
    rows = common.read_table(spark, data_dir, common.SAMPLES).select("label_type")
    return audits.label_rate_check(rows, min_rate, max_rate)


LABEL_RATE_CHECK_SQL = """
SELECT n_seen, n_pos, n_pos / n_seen AS pos_rate, (n_pos / n_seen BETWEEN 0.001 AND 0.10) AS passed
FROM (SELECT count(*)::BIGINT AS n_seen, count(*) FILTER (WHERE label_type = 2)::BIGINT AS n_pos FROM impressions)
"""


def _oob(spark: SparkSession, data_dir: str, table: str, m: Manifest, policies: dict[str, str]) -> DataFrame:
    cols = [f.column for f in m.int_features()] + [c for d in m.domains() for c in d.side_columns]
    rows = common.read_table(spark, data_dir, table).select(*cols)
    return audits.oob_stats(rows, m, policies, DEFAULT_MAX_LENS)


def oob_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, count and range of kept ids at or above the declared vocabulary."""
    m = common.manifest(spark, data_dir)
    return _oob(spark, data_dir, common.SAMPLES, m, common.policies(spark, data_dir, m))


def oob_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-vocabulary rates of scoring requests against training samples, with drift flags.

    Both sides are cut with the truncation policy voted on the training
    samples, the policy a trained model carries to scoring.
    """
    m = common.manifest(spark, data_dir)
    pol = common.policies(spark, data_dir, m)
    train = _oob(spark, data_dir, common.SAMPLES, m, pol)
    evals = _oob(spark, data_dir, common.REQUESTS, m, pol)
    n_train = common.read_table(spark, data_dir, common.SAMPLES).count()
    n_eval = common.read_table(spark, data_dir, common.REQUESTS).count()
    return audits.oob_drift_check(train, n_train, evals, n_eval)


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id feature and history list, how far the ids in scoring requests differ from those in the training samples."""
    m = common.manifest(spark, data_dir)
    columns = [f.column for f in m.int_features()] + [c for d in m.domains() for c in d.side_columns]
    train, score = (common.read_table(spark, data_dir, table).select(*columns) for table in (common.SAMPLES, common.REQUESTS))
    return audits.id_shift(train, score, columns)


def _ids_sql(side: str, table: str) -> str:
    scalars = ("user_int_feats_1", "user_int_feats_3", "item_int_feats_5", "item_int_feats_7")
    lists = (
        "user_int_feats_15", "user_int_feats_62", "user_int_feats_66", "item_int_feats_11", "domain_a_seq_38", "domain_a_seq_40",
        "domain_b_seq_66", "domain_b_seq_68", "domain_c_seq_28", "domain_c_seq_29", "domain_d_seq_25",
    )
    return " UNION ALL ".join(
        [f"SELECT '{side}' AS side, '{c}' AS c, {c} AS id FROM {table}" for c in scalars]
        + [f"SELECT '{side}', '{c}', unnest({c}) FROM {table}" for c in lists]
    )


FEATURE_SHIFT_REPORT_SQL = f"""
WITH v AS ({_ids_sql("train", "impressions")} UNION ALL {_ids_sql("score", "scoring_requests")}),
k AS (SELECT c, id, count(*) FILTER (WHERE side = 'train') AS t, count(*) FILTER (WHERE side = 'score') AS s
      FROM v WHERE id > 0 GROUP BY c, id),
n AS (SELECT c, sum(t) AS nt, sum(s) AS ns FROM k GROUP BY c)
SELECT c AS "column", any_value(nt)::BIGINT AS n_train, any_value(ns)::BIGINT AS n_score,
       CASE WHEN any_value(ns) > 0 THEN coalesce(sum(s) FILTER (WHERE t = 0), 0) / any_value(ns)::DOUBLE END AS unseen_rate,
       CASE WHEN any_value(ns) > 0 AND any_value(nt) > 0 THEN sum(abs(t / nt::DOUBLE - s / ns::DOUBLE)) / 2 END AS shift
FROM k JOIN n USING (c) GROUP BY c
"""


def time_split_check(spark: SparkSession, data_dir: str, valid_ratio: float = VALID_RATIO, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Whether the time split keeps every training row no newer than validation."""
    rows = common.samples(spark, data_dir, ["timestamp"])
    return audits.time_split_check(split_by_time(rows, valid_ratio, block_rows))


# impressions with row_pos (r), their 1000-row blocks (b) and each block's time split (s)
VALID_BLOCKS_SQL = """
WITH r AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM impressions),
b AS (SELECT row_pos // 1000 AS block_id, min("timestamp") AS min_ts, max("timestamp") AS max_ts FROM r GROUP BY 1),
n AS (SELECT count(*) AS n FROM b),
k AS (SELECT n, least(greatest(1, floor(n * 0.1)), n - 1) AS k FROM n),
s AS (SELECT b.*, CASE WHEN row_number() OVER (ORDER BY min_ts, block_id) - 1 >= n - k THEN 'valid' ELSE 'train' END AS split
      FROM b, k)
"""

TIME_SPLIT_CHECK_SQL = VALID_BLOCKS_SQL + """
SELECT max(max_ts) FILTER (WHERE split = 'train')::BIGINT AS max_train_ts,
       min(min_ts) FILTER (WHERE split = 'valid')::BIGINT AS min_valid_ts,
       count(*) FILTER (WHERE split = 'train')::BIGINT AS n_train_blocks,
       count(*) FILTER (WHERE split = 'valid')::BIGINT AS n_valid_blocks,
       max(max_ts) FILTER (WHERE split = 'train') <= min(min_ts) FILTER (WHERE split = 'valid') AS passed
FROM s
"""

def _valid_rows(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    rows = common.samples(spark, data_dir, ["timestamp", *columns])
    split = split_by_time(rows.select("row_pos", "timestamp"))
    return split.attach(rows).filter(F.col("split") == "valid")


def history_leak_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, history events not strictly before their sample time, in validation rows."""
    m = common.manifest(spark, data_dir)
    return audits.history_leak_probe(_valid_rows(spark, data_dir, common.time_columns(m)), m)


# counts with a join against the validation blocks, unlike the attached split column of the job
HISTORY_LEAK_PROBE_SQL = VALID_BLOCKS_SQL + """,
v AS (SELECT r.* FROM r JOIN s ON r.row_pos // 1000 = s.block_id WHERE s.split = 'valid'),
t AS (SELECT 'seq_a' AS domain, "timestamp" AS ts, domain_a_seq_39 AS l FROM v
      UNION ALL SELECT 'seq_b', "timestamp", domain_b_seq_67 FROM v
      UNION ALL SELECT 'seq_c', "timestamp", domain_c_seq_27 FROM v
      UNION ALL SELECT 'seq_d', "timestamp", domain_d_seq_26 FROM v)
SELECT domain, count(*)::BIGINT AS n_rows,
       coalesce(sum(len(list_filter(coalesce(l, []), lambda x: x IS NOT NULL))), 0)::BIGINT AS n_events,
       coalesce(sum(len(list_filter(coalesce(l, []), lambda x: x >= ts))), 0)::BIGINT AS n_leaks
FROM t GROUP BY domain
"""

def infer_truncation_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, votes for oldest-first or newest-first storage and the resulting policy."""
    m = common.manifest(spark, data_dir)
    rows = common.read_table(spark, data_dir, common.SAMPLES).select(*common.time_columns(m))
    return audits.truncation_votes(rows, m)


_TIME_LISTS_SQL = """
WITH d AS (SELECT unnest(['seq_a', 'seq_b', 'seq_c', 'seq_d']) AS domain),
t AS (SELECT 'seq_a' AS domain, domain_a_seq_39 AS l FROM {table}
      UNION ALL SELECT 'seq_b', domain_b_seq_67 FROM {table}
      UNION ALL SELECT 'seq_c', domain_c_seq_27 FROM {table}
      UNION ALL SELECT 'seq_d', domain_d_seq_26 FROM {table})
"""

# votes over the first and last positive times of each list
INFER_TRUNCATION_POLICY_SQL = _TIME_LISTS_SQL.format(table="impressions") + """,
p AS (SELECT domain, list_filter(l, lambda x: x > 0) AS p FROM t),
v AS (SELECT domain, count(*) FILTER (WHERE len(p) >= 2 AND p[-1] >= p[1]) AS n_asc,
             count(*) FILTER (WHERE len(p) >= 2 AND p[-1] < p[1]) AS n_desc FROM p GROUP BY domain)
SELECT d.domain, coalesce(n_asc, 0)::BIGINT AS n_asc, coalesce(n_desc, 0)::BIGINT AS n_desc,
       CASE WHEN coalesce(n_asc, 0) >= coalesce(n_desc, 0) THEN 'tail' ELSE 'head' END AS policy
FROM d LEFT JOIN v USING (domain)
"""

def sequence_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, histories running newest first, oldest first or flat."""
    m = common.manifest(spark, data_dir)
    rows = common.read_table(spark, data_dir, common.SAMPLES).select(*common.time_columns(m))
    return audits.sequence_order_report(rows, m)


SEQUENCE_ORDER_REPORT_SQL = _TIME_LISTS_SQL.format(table="impressions") + """,
e AS (SELECT domain, l[1] AS f, l[len(l)] AS la FROM t WHERE len(l) >= 2 AND l[1] IS NOT NULL AND l[len(l)] IS NOT NULL),
c AS (SELECT domain, count(*) FILTER (WHERE f > la) AS n_dec, count(*) FILTER (WHERE f < la) AS n_inc,
             count(*) FILTER (WHERE f = la) AS n_flat FROM e GROUP BY domain)
SELECT d.domain, coalesce(n_dec, 0)::BIGINT AS n_decreasing, coalesce(n_inc, 0)::BIGINT AS n_increasing,
       coalesce(n_flat, 0)::BIGINT AS n_flat,
       CASE WHEN coalesce(n_dec, 0) > coalesce(n_inc, 0) THEN 'descending'
            WHEN coalesce(n_inc, 0) > coalesce(n_dec, 0) THEN 'ascending' ELSE 'mixed' END AS verdict
FROM d LEFT JOIN c USING (domain)
"""

def id_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether training and scoring user ids agree on being numeric."""
    train = common.read_table(spark, data_dir, common.SAMPLES).select("user_id")
    score = common.read_table(spark, data_dir, common.REQUESTS).select("user_id")
    return audits.id_format_check(train, score)


ID_FORMAT_CHECK_SQL = """
WITH a AS (SELECT bool_and(regexp_full_match(ltrim(user_id::VARCHAR, '-'), '[0-9]+'))
                  FILTER (WHERE user_id::VARCHAR <> '') AS n FROM impressions),
b AS (SELECT bool_and(regexp_full_match(ltrim(user_id::VARCHAR, '-'), '[0-9]+'))
             FILTER (WHERE user_id::VARCHAR <> '') AS n FROM scoring_requests)
SELECT a.n AS train_numeric, b.n AS score_numeric, a.n = b.n AS agree FROM a, b
"""

def audit_training_data(spark: SparkSession, data_dir: str, min_rate: float = 0.001, max_rate: float = 0.10,
                        strict: bool = False) -> DataFrame:
    """The three pre-training audits as pass/fail rows: label rate, time split, history leak; ``strict`` fails on a failed one."""
    m = common.manifest(spark, data_dir)
    tcols = common.time_columns(m)
    rows = common.samples(spark, data_dir, ["timestamp", "label_type", *tcols])
    rate = audits.label_rate(rows).first()
    if rate is None or rate["n_seen"] == 0:
        raise audits.AuditError("audit of an empty table")
    split = split_by_time(rows.select("row_pos", "timestamp"))
    ts = audits.time_split_check(split).first()
    valid = split.attach(rows).filter(F.col("split") == "valid")
    leaks = audits.history_leak_probe(valid, m).agg(F.sum("n_leaks")).first()[0] or 0
    gap = float(ts["max_train_ts"] - ts["min_valid_ts"])
    out = [
        ("label_rate", float(rate["pos_rate"]), bool(min_rate <= rate["pos_rate"] <= max_rate)),
        ("time_split", gap, bool(gap <= 0)),
        ("history_leak", float(leaks), bool(leaks == 0)),
    ]
    failed = [f"{check} ({value:g})" for check, value, passed in out if not passed]
    if strict and failed:
        raise audits.AuditError("failed audits: " + ", ".join(failed))
    return spark.createDataFrame(out, "check string, value double, passed boolean")


# Kept values per id column for the out-of-vocabulary audits: scalars as stored, the first dim ids of
# int lists, history side lists cut at the end the policy vote picks (lengths 256, 256, 512, 512).
_OOB_SCALARS = ("user_int_feats_1", "user_int_feats_3", "item_int_feats_5", "item_int_feats_7")
_OOB_LISTS = ("user_int_feats_15", "user_int_feats_62", "user_int_feats_66", "item_int_feats_11")
_OOB_SIDES = (
    ("domain_a_seq_38", "seq_a", 256), ("domain_a_seq_40", "seq_a", 256),
    ("domain_b_seq_66", "seq_b", 256), ("domain_b_seq_68", "seq_b", 256),
    ("domain_c_seq_28", "seq_c", 512), ("domain_c_seq_29", "seq_c", 512),
    ("domain_d_seq_25", "seq_d", 512),
)


def _oob_values_sql(table: str) -> str:
    parts = [f"SELECT '{c}' AS feature, {c} AS x FROM {table}" for c in _OOB_SCALARS]
    parts += [f"SELECT '{c}', unnest({c}[1:(SELECT dim FROM m WHERE feature = '{c}')]) FROM {table}" for c in _OOB_LISTS]
    parts += [
        f"SELECT '{c}', unnest(CASE WHEN (SELECT policy FROM pol WHERE domain = '{d}') = 'head' THEN {c}[1:{n}] "
        f"ELSE {c}[greatest(len({c}) - {n - 1}, 1):] END) FROM {table}"
        for c, d, n in _OOB_SIDES
    ]
    return "\n  UNION ALL ".join(parts)


_OOB_PREFIX_SQL = (
    """
WITH pol AS ("""
    + INFER_TRUNCATION_POLICY_SQL
    + """),
m AS (SELECT CASE family WHEN 'user_int' THEN 'user_int_feats_' || fid WHEN 'item_int' THEN 'item_int_feats_' || fid
                         ELSE prefix || '_' || fid END AS feature, vocab, coalesce(dim, 1) AS dim
      FROM feature_manifest WHERE family IN ('user_int', 'item_int') OR (family = 'seq' AND NOT is_time)),
"""
)

OOB_STATS_SQL = (
    _OOB_PREFIX_SQL
    + "vals AS (\n  "
    + _oob_values_sql("impressions")
    + """)
SELECT v.feature AS "column", count(*)::BIGINT AS n_oob, min(v.x) AS min_oob, max(v.x) AS max_oob
FROM vals v JOIN m ON m.feature = v.feature WHERE m.vocab > 0 AND v.x >= m.vocab GROUP BY v.feature
"""
)

OOB_DRIFT_CHECK_SQL = (
    _OOB_PREFIX_SQL
    + "tv AS (\n  "
    + _oob_values_sql("impressions")
    + "),\nev AS (\n  "
    + _oob_values_sql("scoring_requests")
    + """),
tn AS (SELECT v.feature, count(*) AS n FROM tv v JOIN m ON m.feature = v.feature WHERE m.vocab > 0 AND v.x >= m.vocab GROUP BY 1),
en AS (SELECT v.feature, count(*) AS n FROM ev v JOIN m ON m.feature = v.feature WHERE m.vocab > 0 AND v.x >= m.vocab GROUP BY 1),
r AS (SELECT en.feature, coalesce(tn.n, 0) / greatest((SELECT count(*) FROM impressions), 1)::DOUBLE AS train_rate,
             en.n / greatest((SELECT count(*) FROM scoring_requests), 1)::DOUBLE AS eval_rate
      FROM en LEFT JOIN tn USING (feature))
SELECT feature AS "column", train_rate, eval_rate, eval_rate > 0.01 AS abs_fail,
       train_rate > 0 AND eval_rate > 2 * train_rate AS ratio_fail
FROM r
"""
)


# the three pre-training checks over the time split stated in VALID_BLOCKS_SQL
AUDIT_TRAINING_DATA_SQL = VALID_BLOCKS_SQL + """,
j AS (SELECT r.*, s.split FROM r JOIN s ON r.row_pos // 1000 = s.block_id),
lr AS (SELECT (count(*) FILTER (WHERE label_type = 2))::DOUBLE / count(*) AS v FROM r),
tsplit AS (SELECT (max("timestamp") FILTER (WHERE split = 'train') - min("timestamp") FILTER (WHERE split = 'valid'))::DOUBLE AS v
           FROM j),
lists AS (SELECT "timestamp" AS ts, domain_a_seq_39 AS l FROM j WHERE split = 'valid'
          UNION ALL SELECT "timestamp", domain_b_seq_67 FROM j WHERE split = 'valid'
          UNION ALL SELECT "timestamp", domain_c_seq_27 FROM j WHERE split = 'valid'
          UNION ALL SELECT "timestamp", domain_d_seq_26 FROM j WHERE split = 'valid'),
lk AS (SELECT coalesce(sum(len(list_filter(l, lambda t: t >= ts))), 0)::DOUBLE AS v FROM lists)
SELECT 'label_rate' AS "check", v AS value, v BETWEEN 0.001 AND 0.10 AS passed FROM lr
UNION ALL SELECT 'time_split', v, v <= 0 FROM tsplit
UNION ALL SELECT 'history_leak', v, v = 0 FROM lk
"""
