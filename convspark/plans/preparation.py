"""Jobs that rewrite sample tables for training: repaired rows, and rates of users and items as further features.

Each writes a folder that the other jobs can read as a data folder, with its own manifest table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.manifest import Manifest
from convspark.operators import repair
from convspark.operators.histories import known_rates
from convspark.operators.ordered import global_rank
from convspark.operators.splits import BLOCK_ROWS
from convspark.plans import common
from convspark.session import checkpointed, work_path
from convspark.sources import sinks
from convspark.sources.samples import table_path

ROW_POS = "row_pos"


def _write_manifest(spark: SparkSession, m: Manifest, folder: str) -> None:
    m.to_dataframe(spark).coalesce(1).write.parquet(table_path(folder, common.MANIFEST))


def enrich_samples(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Click and conversion rates of each sample's and request's user and item, as known at its time.

    Writes both tables to ``path``, in their order, with two further dense features: for the user and for the item, the logarithm
    of one plus the earlier samples, and both rates (0 where there are none). Returns the rates and counts of every row.
    """
    m = common.manifest(spark, data_dir)
    keys = ["user_id", "item_id", "timestamp"]
    asks = [
        common.samples(spark, data_dir, keys, table).withColumn("source", F.lit(table)) for table in (common.SAMPLES, common.REQUESTS)
    ]
    evidence = common.read_table(spark, data_dir, common.SAMPLES).select(*keys, "label_type", "label_time")
    figures = [f"{name}_{what}" for name in ("user", "item") for what in ("n", "click_rate", "conv_rate")]
    rates = checkpointed(known_rates(asks[0].unionByName(asks[1]), evidence).select("source", ROW_POS, *figures))

    def dense(name: str) -> Column:
        parts = [F.log1p(f"{name}_n"), *(F.coalesce(f"{name}_{rate}", F.lit(0.0)) for rate in ("click_rate", "conv_rate"))]
        return F.array(*parts).cast("array<float>")

    enriched, (user, item) = m.with_dense([3, 3])
    target = path or work_path(spark, "enriched", uuid.uuid4().hex)
    for table in (common.SAMPLES, common.REQUESTS):
        new = rates.where(F.col("source") == table).select(ROW_POS, dense("user").alias(user), dense("item").alias(item))
        sinks.rechunk_parquet(common.samples(spark, data_dir, table=table), table_path(target, table), BLOCK_ROWS, more=new)
    _write_manifest(spark, enriched, target)
    return rates


# each row's earlier samples by a join on the key, labels counted only once their own time has passed
ENRICH_SAMPLES_SQL = """
WITH e AS (SELECT user_id, item_id, "timestamp" AS ts, label_type, label_time FROM impressions),
q AS (SELECT 'impressions' AS source, row_number() OVER () - 1 AS row_pos, user_id, item_id, "timestamp" AS ts FROM impressions
      UNION ALL SELECT 'scoring_requests', row_number() OVER () - 1, user_id, item_id, "timestamp" FROM scoring_requests),
u AS (SELECT source, row_pos, count(e.ts) AS n,
             count(e.ts) FILTER (WHERE label_type IN (1, 2) AND label_time < q.ts) AS clicks,
             count(e.ts) FILTER (WHERE label_type = 2 AND label_time < q.ts) AS convs
      FROM q LEFT JOIN e ON e.user_id = q.user_id AND e.ts < q.ts GROUP BY source, row_pos),
i AS (SELECT source, row_pos, count(e.ts) AS n,
             count(e.ts) FILTER (WHERE label_type IN (1, 2) AND label_time < q.ts) AS clicks,
             count(e.ts) FILTER (WHERE label_type = 2 AND label_time < q.ts) AS convs
      FROM q LEFT JOIN e ON e.item_id = q.item_id AND e.ts < q.ts GROUP BY source, row_pos)
SELECT source, row_pos, u.n AS user_n, u.clicks / nullif(u.n, 0)::DOUBLE AS user_click_rate, u.convs / nullif(u.n, 0)::DOUBLE AS user_conv_rate,
       i.n AS item_n, i.clicks / nullif(i.n, 0)::DOUBLE AS item_click_rate, i.convs / nullif(i.n, 0)::DOUBLE AS item_conv_rate
FROM u JOIN i USING (source, row_pos)
"""


def repair_training_data(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the samples so that the time and leak audits pass: no future events, no re-sent copies, rows in time order.

    Writes the samples and the manifest to ``path``. Returns one row per written row: its new and its old position, its time
    and the number of events removed.
    """
    m = common.manifest(spark, data_dir)
    rows = repair.without_future_events(common.samples(spark, data_dir), m)
    kept = repair.first_of_each(rows)
    n = kept.count()
    target = path or work_path(spark, "repaired", uuid.uuid4().hex)
    copies = checkpointed(rows.select(ROW_POS).join(kept.select(ROW_POS), ROW_POS, "left_anti"))
    # whole rows are shuffled once, into their order; copies are few, so that Spark can broadcast their positions
    ordered = rows.drop("n_removed").join(copies, ROW_POS, "left_anti")
    sinks.write_sorted(ordered, table_path(target, common.SAMPLES), ["timestamp", ROW_POS], n)
    _write_manifest(spark, m, target)
    return global_rank(kept, ["timestamp", ROW_POS], name="pos").select("pos", ROW_POS, "timestamp", "n_removed")


_LISTS = {"a": (39, (38, 39, 40)), "b": (67, (66, 67, 68)), "c": (27, (27, 28, 29)), "d": (26, (25, 26))}
_CUT = {
    f"domain_{d}_seq_{fid}": f"domain_{d}_seq_{time}" for d, (time, fids) in _LISTS.items() for fid in fids
}
_PLAIN = (
    "user_id, item_id, label_type, label_time, \"timestamp\", user_int_feats_1, user_int_feats_3, user_int_feats_15, user_int_feats_62, "
    "user_int_feats_66, item_int_feats_5, item_int_feats_7, item_int_feats_11, user_dense_feats_61, user_dense_feats_87"
)
# lists without the positions whose time is at or after the row's, then the first of the rows that are equal in all columns
REPAIR_TRAINING_DATA_SQL = f"""
WITH r AS (SELECT row_number() OVER () - 1 AS row_pos, * FROM impressions),
f AS (SELECT row_pos, {_PLAIN},
             {" + ".join(f'coalesce(len(list_filter(domain_{d}_seq_{time}, lambda x: x >= "timestamp")), 0)' for d, (time, _) in _LISTS.items())} AS n_removed,
             {", ".join(f'list_filter({c}, lambda x, i: NOT coalesce({time}[i] >= "timestamp", false)) AS {c}' for c, time in _CUT.items())}
      FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY {_PLAIN}, {", ".join(_CUT)} ORDER BY row_pos) AS k FROM f)
SELECT row_number() OVER (ORDER BY "timestamp", row_pos) - 1 AS pos, row_pos, "timestamp", n_removed FROM k WHERE k = 1
"""
