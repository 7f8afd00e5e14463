"""Dataset jobs over the sample table: checked scans, manifest inference, block
statistics and rewrites, head samples, block splits and seeded batch export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.manifest import Manifest
from convspark.operators import audits, schema, splits
from convspark.plans import common
from convspark.session import work_path
from convspark.sources import samples as src
from convspark.sources import sinks

ROW_POS = "row_pos"


def scan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows read under the manifest in source order (required columns checked first).

    The scan itself passes every column through; this job returns the keys
    of each stored row, so the Parquet scan reads only those columns.
    """
    m = common.manifest(spark, data_dir)
    rows = common.checked_samples(spark, data_dir, m)
    return rows.select(ROW_POS, "user_id", "item_id", "timestamp", "label_type")


SCAN_SAMPLES_SQL = """
SELECT row_number() OVER () - 1 AS row_pos, user_id, item_id, "timestamp", label_type FROM impressions
"""


def infer_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family, feature id, vocabulary and width of each feature column, from names and values."""
    return schema.infer_feature_schema(common.read_table(spark, data_dir, common.SAMPLES))


# One aggregate per feature column of the sample table, named here rather than matched by pattern:
# scalar ids, id lists, dense lists and history lists, each with its family, fid and domain.
_SCHEMA_COLUMNS = (
    [("user_int_feats_1", "user_int", 1, None, "scalar"), ("user_int_feats_3", "user_int", 3, None, "scalar"),
     ("user_int_feats_15", "user_int", 15, None, "list"), ("user_int_feats_62", "user_int", 62, None, "list"),
     ("user_int_feats_66", "user_int", 66, None, "list"), ("item_int_feats_5", "item_int", 5, None, "scalar"),
     ("item_int_feats_7", "item_int", 7, None, "scalar"), ("item_int_feats_11", "item_int", 11, None, "list"),
     ("user_dense_feats_61", "user_dense", 61, None, "dense"), ("user_dense_feats_87", "user_dense", 87, None, "dense")]
    + [(f"domain_{d}_seq_{fid}", "seq", fid, f"seq_{d}", "seq")
       for d, fids in (("a", (38, 39, 40)), ("b", (66, 67, 68)), ("c", (27, 28, 29)), ("d", (25, 26))) for fid in fids]
)


def _schema_branch(column: str, family: str, fid: int, domain: str | None, kind: str) -> str:
    vocab = {
        "scalar": f"greatest(coalesce(max({column}), 0), 0) + 1",
        "list": f"greatest(coalesce(max(list_max({column})), 0), 0) + 1",
        "seq": f"greatest(coalesce(max(list_max({column})), 0), 0) + 1",
        "dense": "NULL",
    }[kind]
    dim = {"scalar": "1", "list": f"greatest(1, coalesce(max(len({column})), 0))",
           "dense": f"greatest(1, coalesce(max(len({column})), 0))", "seq": "NULL"}[kind]
    dom = "NULL" if domain is None else f"'{domain}'"
    return (f"SELECT '{column}' AS \"column\", '{family}' AS family, {fid}::INTEGER AS fid, {dom}::VARCHAR AS domain, "
            f"({vocab})::BIGINT AS vocab, ({dim})::INTEGER AS dim FROM impressions")


INFER_FEATURE_SCHEMA_SQL = "\nUNION ALL ".join(_schema_branch(*c) for c in _SCHEMA_COLUMNS)


def _positive_values_branch(column: str, fid: int, domain: str) -> str:
    return (f"SELECT '{domain}' AS domain, {fid} AS fid, rn, unnest(range(1, len({column}) + 1)) AS i, "
            f"unnest({column}) AS x FROM r")


# every element of each history list with its row and position; the first 512 positive ones vote
DETECT_TIME_FEATURE_SQL = (
    """
WITH r AS (SELECT row_number() OVER () AS rn, * FROM impressions),
e AS ("""
    + "\n  UNION ALL ".join(_positive_values_branch(c, fid, d) for c, _, fid, d, kind in _SCHEMA_COLUMNS if kind == "seq")
    + """),
p AS (SELECT domain, fid, x, row_number() OVER (PARTITION BY domain, fid ORDER BY rn, i) AS k FROM e WHERE x > 0),
h AS (SELECT domain, fid, count(*) FILTER (WHERE x >= 1000000000) AS hits FROM p WHERE k <= 512 GROUP BY domain, fid),
d AS (SELECT DISTINCT domain FROM e)
SELECT d.domain,
       (first(h.fid ORDER BY h.hits DESC, h.fid) FILTER (WHERE h.hits > 0))::INTEGER AS ts_fid,
       coalesce(max(h.hits) FILTER (WHERE h.hits > 0), 0)::BIGINT AS hits
FROM d LEFT JOIN h USING (domain) GROUP BY d.domain
"""
)


def detect_time_feature(spark: SparkSession, data_dir: str, first_rows: int = 4096) -> DataFrame:
    """Per history domain, the list column that holds Unix timestamps.

    The first values of each column decide, so leading rows are read: ``first_rows``, then 16 times as many for
    the columns that have too few values there, and so on to the end of the table.
    """
    raw = common.read_table(spark, data_dir, common.SAMPLES)
    seq_cols = [c for c, fam, _, _ in schema.feature_columns(raw) if fam == "seq"]
    needed: dict[str, int] = {}
    first = first_rows
    while len(needed) < len(seq_cols):
        missing = [c for c in seq_cols if c not in needed]
        n, values = schema.positive_values(common.samples(spark, data_dir, missing, first=first))
        needed |= {c: first for c in missing if n < first or values[c] >= schema.TIME_SAMPLE}
        first *= 16
    rows = common.samples(spark, data_dir, seq_cols, first=max(needed.values(), default=first_rows))
    return schema.detect_time_feature(
        rows.select(ROW_POS, *(F.when(F.col(ROW_POS) < needed[c], F.col(c)).alias(c) for c in seq_cols))
    )


def block_time_stats(spark: SparkSession, data_dir: str, block_rows: int = splits.BLOCK_ROWS) -> DataFrame:
    """Row count and time range of each 1000-row block, with its rank in time order."""
    return splits.block_time_stats(common.samples(spark, data_dir, ["timestamp"]), block_rows)


def _fresh(spark: SparkSession, what: str) -> str:
    return work_path(spark, what, uuid.uuid4().hex)


def rechunk_parquet(spark: SparkSession, data_dir: str, block_rows: int = 200, path: str | None = None) -> DataFrame:
    """Rewrite the sample table in blocks of at most ``block_rows`` rows, with its manifest; read it back."""
    m = common.manifest(spark, data_dir)
    rows = common.samples(spark, data_dir)
    target = path or _fresh(spark, "rechunked")
    sinks.rechunk_parquet(rows, target, block_rows, manifest_json=m.to_json())
    back = src.with_row_pos(src.read_parquet(spark, target), ["user_id", "timestamp"])
    return back.select(
        ROW_POS, F.floor(F.col(ROW_POS) / F.lit(block_rows)).cast("long").alias("block"), "user_id", "timestamp"
    )


def _manifest_from_rows(rows: list) -> Manifest:
    from convspark.manifest import Feature

    return Manifest(
        Feature(
            family=r["family"], fid=int(r["fid"]), vocab=r["vocab"], dim=r["dim"], domain=r["domain"],
            prefix=r["prefix"], is_time=bool(r["is_time"]),
        )
        for r in rows
    )


def prepare_dataset(spark: SparkSession, data_dir: str, block_rows: int = 200, path: str | None = None) -> DataFrame:
    """Infer the manifest of the sample table, rewrite the table in blocks with it, and report label counts.

    Written below ``path``: ``data/`` (the blocks and ``manifest.json``) and
    ``label_counts/`` (rows per label_type and the total). Returns the manifest.
    """
    raw = common.read_table(spark, data_dir, common.SAMPLES)
    times = detect_time_feature(spark, data_dir)
    inferred = schema.manifest_with_time(schema.infer_feature_schema(raw), times)
    # the manifest has one row per feature column
    manifest_rows = inferred.collect()
    m = _manifest_from_rows(manifest_rows)
    root = path or _fresh(spark, "prepared")
    sinks.rechunk_parquet(common.samples(spark, data_dir), f"{root}/data", block_rows, manifest_json=m.to_json())
    audits.label_distribution(raw.select("label_type")).coalesce(1).write.json(f"{root}/label_counts")
    return spark.createDataFrame(manifest_rows, inferred.schema).drop("prefix")


RECHUNK_PARQUET_SQL = """
SELECT row_number() OVER () - 1 AS row_pos, (row_number() OVER () - 1) // 200 AS block, user_id, "timestamp" FROM impressions
"""

# the inferred schema with each history list marked as the time list of its domain or not
PREPARE_DATASET_SQL = (
    "WITH sch AS ("
    + INFER_FEATURE_SCHEMA_SQL
    + "),\nt AS ("
    + DETECT_TIME_FEATURE_SQL
    + """)
SELECT sch."column", sch.family, sch.fid, sch.domain, sch.vocab, sch.dim,
       coalesce(sch.family = 'seq' AND sch.fid = t.ts_fid, false) AS is_time
FROM sch LEFT JOIN t ON t.domain = sch.domain
"""
)


def head_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` sample rows in source order."""
    return common.samples(spark, data_dir, ["user_id", "timestamp"], first=n)


HEAD_SAMPLE_SQL = """
SELECT * FROM (SELECT row_number() OVER () - 1 AS row_pos, user_id, "timestamp" FROM impressions) WHERE row_pos < 100
"""


def _time_split(spark: SparkSession, data_dir: str, valid_ratio: float = splits.VALID_RATIO) -> splits.BlockSplit:
    return splits.split_by_time(common.samples(spark, data_dir, ["timestamp"]), valid_ratio)


def split_by_position(spark: SparkSession, data_dir: str, valid_ratio: float = splits.VALID_RATIO) -> DataFrame:
    """Each block's split: the last blocks in file order are validation."""
    return splits.split_by_position(common.samples(spark, data_dir, ["timestamp"]), valid_ratio).assignment()


SPLIT_BY_POSITION_SQL = """
WITH b AS (SELECT DISTINCT (row_number() OVER () - 1) // 1000 AS block_id FROM impressions),
n AS (SELECT count(*) AS n FROM b),
k AS (SELECT n, least(greatest(1, floor(n * 0.1)), n - 1) AS k FROM n)
SELECT block_id::BIGINT AS block_id, CASE WHEN block_id >= n - k THEN 'valid' ELSE 'train' END AS split FROM b, k
"""


def split_by_time(spark: SparkSession, data_dir: str, valid_ratio: float = splits.VALID_RATIO) -> DataFrame:
    """Each block's split: the newest blocks by earliest time are validation."""
    return _time_split(spark, data_dir, valid_ratio).assignment()


_BLOCKS_BY_TIME_SQL = """
WITH r AS (SELECT (row_number() OVER () - 1) // 1000 AS block_id, "timestamp" AS ts FROM impressions),
b AS (SELECT block_id, min(ts) AS min_ts FROM r GROUP BY block_id),
n AS (SELECT count(*) AS n FROM b),
k AS (SELECT n, least(greatest(1, floor(n * 0.1)), n - 1) AS k FROM n),
s AS (SELECT block_id, min_ts, row_number() OVER (ORDER BY min_ts, block_id) - 1 AS time_rank FROM b),
t AS (SELECT s.*, CASE WHEN time_rank >= n - k THEN 'valid' ELSE 'train' END AS split FROM s, k),
tr AS (SELECT t.*, CASE WHEN split = 'train' THEN row_number() OVER (PARTITION BY split ORDER BY min_ts, block_id) - 1 END
              AS train_rank,
              count(*) FILTER (WHERE split = 'train') OVER () AS n_train FROM t)
"""

SPLIT_BY_TIME_SQL = _BLOCKS_BY_TIME_SQL + "SELECT block_id::BIGINT AS block_id, split FROM tr"


def limit_train_fraction(spark: SparkSession, data_dir: str, train_ratio: float = 0.5) -> DataFrame:
    """Time split where only the earliest fraction of train blocks stays train; the rest is unused."""
    return splits.limit_train_fraction(_time_split(spark, data_dir), train_ratio).assignment()


LIMIT_TRAIN_FRACTION_SQL = _BLOCKS_BY_TIME_SQL + """
SELECT block_id::BIGINT AS block_id,
       CASE WHEN split = 'train' AND train_rank >= greatest(1, floor(n_train * 0.5)) THEN 'unused' ELSE split END AS split
FROM tr
"""


def carve_holdout(spark: SparkSession, data_dir: str, lo: float = 0.4, hi: float = 0.5) -> DataFrame:
    """Time split with a mid-range slice of the train blocks held out."""
    return splits.carve_holdout(_time_split(spark, data_dir), lo, hi).assignment()


CARVE_HOLDOUT_SQL = _BLOCKS_BY_TIME_SQL + """
SELECT block_id::BIGINT AS block_id,
       CASE WHEN split = 'train' AND train_rank >= floor(0.4 * n_train) AND train_rank < floor(0.5 * n_train)
            THEN 'holdout' ELSE split END AS split
FROM tr
"""

BLOCK_TIME_STATS_SQL = """
WITH r AS (SELECT (row_number() OVER () - 1) // 1000 AS block_id, "timestamp" AS ts FROM impressions),
b AS (SELECT block_id, count(*) AS n_rows, min(ts) AS min_ts, max(ts) AS max_ts FROM r GROUP BY block_id)
SELECT block_id::BIGINT AS block_id, n_rows::BIGINT AS n_rows, min_ts::BIGINT AS min_ts, max_ts::BIGINT AS max_ts,
       (row_number() OVER (ORDER BY min_ts, block_id) - 1)::BIGINT AS time_rank
FROM b
"""


def shuffle_batches(spark: SparkSession, data_dir: str, seed: int = 42, batch_size: int = 256) -> DataFrame:
    """A seeded permutation of the sample rows cut into batches: batch and position of each row."""
    return splits.shuffle_batches(common.samples(spark, data_dir, []), seed, batch_size).select(ROW_POS, "batch", "pos")
