"""Streaming jobs: featurize scoring requests as they arrive, score them with the
saved model into running per-user means, count labelled samples into
per-user daily label rates, and keep every user's latest actions. Each run below uses its own
sink and checkpoint folder unless given; rerunning with the same folders
resumes the stream from its checkpoint."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from convspark.plans import common
from convspark.plans.model import ensure_model
from convspark.session import work_path
from convspark.sources.samples import table_path
from convspark.streaming import histories, rates, requests

# Truncation policy fixed before the request stream starts: newest-first
# domains keep the head, oldest-first (and mixed) domains keep the tail.
STREAM_POLICIES = {"seq_a": "head", "seq_b": "tail", "seq_c": "tail", "seq_d": "head"}


def _run_dir(spark: SparkSession, what: str, run_dir: str | None) -> str:
    return run_dir or work_path(spark, what, uuid.uuid4().hex)


def stream_featurize_requests(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Featurize scoring requests as a stream into a Parquet sink; returns the sink's rows."""
    root = _run_dir(spark, "request_features", run_dir)
    m = common.manifest(spark, data_dir)
    stream = requests.request_stream(spark, table_path(data_dir, common.REQUESTS))
    sink = os.path.join(root, "sink")
    requests.featurize_stream(stream, m, STREAM_POLICIES, sink, os.path.join(root, "checkpoint"))
    return spark.read.parquet(sink)


def stream_score_requests(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Score scoring requests as a stream with the saved model; returns the running per-user means."""
    root = _run_dir(spark, "request_scores", run_dir)
    model = ensure_model(spark, data_dir, model_dir)
    stream = requests.request_stream(spark, table_path(data_dir, common.REQUESTS))
    sink = os.path.join(root, "sink")
    requests.score_stream(stream, model, sink, os.path.join(root, "checkpoint"))
    return requests.current_user_scores(spark, sink)


def stream_entity_rates(spark: SparkSession, data_dir: str, run_dir: str | None = None, window: str = "1 day") -> DataFrame:
    """Per user and event-time window, sample, click and conversion counts and rates over
    impressions arriving as a stream; late samples are counted too."""
    root = _run_dir(spark, "entity_rates", run_dir)
    stream = requests.request_stream(spark, table_path(data_dir, common.SAMPLES))
    sink = os.path.join(root, "sink")
    rates.rates_stream(stream, sink, os.path.join(root, "checkpoint"), window)
    return rates.current_window_rates(spark, sink)


STREAM_ENTITY_RATES_SQL = """
SELECT user_id, (floor("timestamp" / 86400) * 86400)::BIGINT AS window_start,
       count(*)::BIGINT AS n_samples,
       (count(*) FILTER (WHERE label_type IN (1, 2)))::BIGINT AS n_clicks,
       (count(*) FILTER (WHERE label_type = 2))::BIGINT AS n_convs,
       (count(*) FILTER (WHERE label_type IN (1, 2)))::DOUBLE / count(*) AS click_rate,
       (count(*) FILTER (WHERE label_type = 2))::DOUBLE / count(*) AS conv_rate
FROM impressions GROUP BY 1, 2
"""


def stream_user_histories(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every user's latest actions per domain, newest first, kept up to date from the action log as it arrives."""
    root = _run_dir(spark, "user_histories", run_dir)
    stream = requests.request_stream(spark, table_path(data_dir, common.ACTIONS))
    sink = os.path.join(root, "sink")
    histories.histories_stream(stream, sink, os.path.join(root, "checkpoint"))
    return histories.current_histories(spark, sink)


STREAM_USER_HISTORIES_SQL = """
WITH a AS (SELECT DISTINCT user_id, domain, event_ts, action_id, item_id, coalesce(side_id, 0) AS side_id
           FROM user_actions WHERE event_ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, domain ORDER BY event_ts DESC, action_id DESC) AS k FROM a)
SELECT user_id, domain, list(item_id ORDER BY k) AS items, list(side_id ORDER BY k) AS sides, list(event_ts ORDER BY k) AS times
FROM r WHERE k <= CASE WHEN domain IN ('seq_c', 'seq_d') THEN 512 ELSE 256 END GROUP BY user_id, domain
"""


# the final sink contents: the lengths are the longest side list of each domain, capped at its length
STREAM_FEATURIZE_REQUESTS_SQL = """
SELECT user_id, "timestamp", 0::INTEGER AS label,
       (("timestamp" % 86400) // 3600)::INTEGER AS hour_of_day, (("timestamp" // 86400) % 7)::INTEGER AS day_of_week,
       least(greatest(coalesce(len(domain_a_seq_38), 0), coalesce(len(domain_a_seq_40), 0)), 256)::INTEGER AS seq_a_len,
       least(greatest(coalesce(len(domain_b_seq_66), 0), coalesce(len(domain_b_seq_68), 0)), 256)::INTEGER AS seq_b_len,
       least(greatest(coalesce(len(domain_c_seq_28), 0), coalesce(len(domain_c_seq_29), 0)), 512)::INTEGER AS seq_c_len,
       least(coalesce(len(domain_d_seq_25), 0), 512)::INTEGER AS seq_d_len
FROM scoring_requests
"""
