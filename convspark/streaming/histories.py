"""Every user's latest actions per domain, kept up to date from an arriving action log.

A history holds the latest actions by event time, however late they arrive. These
are enough to go on from: an action that is delivered again is either among them and recognised by
its id, or older than all of them. So each micro-batch writes the latest actions it has seen itself,
and merging parts is the same selection once more.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.operators.histories import latest_actions
from convspark.streaming.parts import MERGE_EVERY, read_parts, run_in_parts


def histories_stream(
    stream: DataFrame, sink: str, checkpoint: str, max_lens: Mapping[str, int] | None = None, every: int = MERGE_EVERY
) -> None:
    """Take the available actions into the histories in ``sink``."""

    def latest(actions: DataFrame) -> DataFrame:
        return latest_actions(actions, max_lens)

    run_in_parts(stream, latest, latest, sink, checkpoint, every)


def current_histories(spark: SparkSession, sink: str, max_lens: Mapping[str, int] | None = None) -> DataFrame:
    """Per (user, domain): parallel lists ``items``, ``sides`` (null as 0) and ``times``, newest first."""
    actions = read_parts(spark, sink, lambda rows: latest_actions(rows, max_lens))
    event = F.struct("event_ts", "action_id", "item_id", F.coalesce("side_id", F.lit(0)).alias("side_id"))
    # a group holds no more than a domain's longest history
    lists = actions.groupBy("user_id", "domain").agg(F.sort_array(F.collect_list(event), asc=False).alias("events"))
    return lists.select(
        "user_id", "domain", F.col("events.item_id").alias("items"), F.col("events.side_id").alias("sides"),
        F.col("events.event_ts").alias("times"),
    )
