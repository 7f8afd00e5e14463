"""History jobs: building point-in-time histories from the action log, removing
leaked events, and per-user prior statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convspark.operators import histories
from convspark.plans import common

DOMAINS = ("seq_a", "seq_b", "seq_c", "seq_d")


def build_histories(spark: SparkSession, data_dir: str, max_len: int = 256) -> DataFrame:
    """Per (sample, domain): the user's latest actions strictly before the sample time."""
    samples = common.samples(spark, data_dir, ["user_id", "timestamp"])
    actions = common.read_table(spark, data_dir, common.ACTIONS)
    return histories.build_histories(samples, actions, DOMAINS, max_len)


BUILD_HISTORIES_SQL = """
WITH s AS (SELECT row_number() OVER () - 1 AS row_pos, user_id, "timestamp" FROM impressions),
d AS (SELECT unnest(['seq_a', 'seq_b', 'seq_c', 'seq_d']) AS domain),
a AS (SELECT DISTINCT action_id, user_id, domain, event_ts, item_id, side_id FROM user_actions WHERE event_ts IS NOT NULL),
r AS (
  SELECT s.row_pos, d.domain, a.item_id, coalesce(a.side_id, 0) AS side_id, a.event_ts,
         row_number() OVER (PARTITION BY s.row_pos, d.domain ORDER BY a.event_ts DESC, a.action_id DESC) AS k
  FROM s CROSS JOIN d
  JOIN a ON a.user_id = s.user_id AND a.domain = d.domain AND a.event_ts < s."timestamp")
SELECT s.row_pos, d.domain,
       coalesce(list(r.item_id ORDER BY r.k) FILTER (WHERE r.k IS NOT NULL), []::BIGINT[]) AS items,
       coalesce(list(r.side_id ORDER BY r.k) FILTER (WHERE r.k IS NOT NULL), []::BIGINT[]) AS sides,
       coalesce(list(r.event_ts ORDER BY r.k) FILTER (WHERE r.k IS NOT NULL), []::BIGINT[]) AS times
FROM s CROSS JOIN d LEFT JOIN r ON r.row_pos = s.row_pos AND r.domain = d.domain AND r.k <= 256
GROUP BY s.row_pos, d.domain
"""


def drop_future_events(spark: SparkSession, data_dir: str, domain: str = "seq_a") -> DataFrame:
    """A domain's lists without the events at or after the sample time, kept aligned."""
    m = common.manifest(spark, data_dir)
    d = m.domain(domain)
    rows = common.samples(spark, data_dir, ["timestamp", *d.columns])
    out = histories.drop_future_events(rows, d.time_column, d.side_columns)
    return out.select("row_pos", *sorted(d.columns, key=lambda c: int(c.rsplit("_", 1)[1])))


# index lambdas (1-based) look up the time at the same position; beyond the time list nothing is dropped
DROP_FUTURE_EVENTS_SQL = """
WITH r AS (SELECT row_number() OVER () - 1 AS row_pos, "timestamp" AS ts,
                  domain_a_seq_38 AS a, domain_a_seq_39 AS t, domain_a_seq_40 AS b FROM impressions)
SELECT row_pos,
       list_filter(a, lambda x, i: NOT coalesce(t[i] >= ts, false)) AS domain_a_seq_38,
       list_filter(t, lambda x, i: NOT coalesce(x >= ts, false)) AS domain_a_seq_39,
       list_filter(b, lambda x, i: NOT coalesce(t[i] >= ts, false)) AS domain_a_seq_40
FROM r
"""


def entity_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: the user's prior sample count, click and conversion rates, and time since the last."""
    rows = common.samples(spark, data_dir, ["user_id", "timestamp", "label_type"])
    return histories.entity_rate_features(rows)


ENTITY_RATE_FEATURES_SQL = """
WITH s AS (SELECT row_number() OVER () - 1 AS row_pos, user_id, "timestamp", label_type FROM impressions)
SELECT a.row_pos,
       count(b.user_id)::BIGINT AS prior_n,
       CASE WHEN count(b.user_id) > 0 THEN (count(*) FILTER (WHERE b.label_type IN (1, 2)))::DOUBLE / count(b.user_id) END AS prior_click_rate,
       CASE WHEN count(b.user_id) > 0 THEN (count(*) FILTER (WHERE b.label_type = 2))::DOUBLE / count(b.user_id) END AS prior_conv_rate,
       (a."timestamp" - max(b."timestamp"))::BIGINT AS since_last
FROM s a LEFT JOIN s b ON a.user_id = b.user_id AND b."timestamp" < a."timestamp"
GROUP BY a.row_pos, a."timestamp"
"""


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sample, domain): the user's earlier action count (all time, last day, last week),
    distinct items, last action time and time since it, from the raw action log."""
    samples = common.samples(spark, data_dir, ["user_id", "timestamp"])
    actions = common.read_table(spark, data_dir, common.ACTIONS)
    return histories.user_history_features(samples, actions, DOMAINS)


USER_HISTORY_FEATURES_SQL = """
WITH s AS (SELECT row_number() OVER () - 1 AS row_pos, user_id, "timestamp" FROM impressions),
d AS (SELECT unnest(['seq_a', 'seq_b', 'seq_c', 'seq_d']) AS domain),
a AS (SELECT DISTINCT action_id, user_id, domain, event_ts, item_id FROM user_actions WHERE event_ts IS NOT NULL)
SELECT s.row_pos, d.domain,
       count(a.action_id)::BIGINT AS n_actions,
       (count(a.action_id) FILTER (WHERE a.event_ts >= s."timestamp" - 86400))::BIGINT AS n_actions_1d,
       (count(a.action_id) FILTER (WHERE a.event_ts >= s."timestamp" - 604800))::BIGINT AS n_actions_7d,
       count(DISTINCT a.item_id)::BIGINT AS n_items,
       max(a.event_ts) AS last_action_ts,
       s."timestamp" - max(a.event_ts) AS since_last
FROM s CROSS JOIN d
LEFT JOIN a ON a.user_id = s.user_id AND a.domain = d.domain AND a.event_ts < s."timestamp"
GROUP BY s.row_pos, d.domain, s."timestamp"
"""
