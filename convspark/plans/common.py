"""Loading the tables of a data folder for the jobs."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from convspark.manifest import Manifest
from convspark.operators.audits import infer_truncation_policy
from convspark.sources.samples import read_manifest, read_positioned, read_table, scan_samples, table_path

SAMPLES = "impressions"
REQUESTS = "scoring_requests"
ACTIONS = "user_actions"
MANIFEST = "feature_manifest"
EMBEDDINGS = "embedding_vectors"
PREDICTIONS = "run_predictions"
RUN_CONFIGS = "run_configs"


def manifest(spark: SparkSession, data_dir: str) -> Manifest:
    return read_manifest(spark, data_dir, MANIFEST)


def samples(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, table: str = SAMPLES, first: int | None = None
) -> DataFrame:
    """Sample rows with ``row_pos``; ``columns`` prunes the scan, and ``first`` keeps it to the files of so many leading rows."""
    return read_positioned(spark, data_dir, table, columns, first)


def checked_samples(
    spark: SparkSession, data_dir: str, m: Manifest, columns: Sequence[str] | None = None, table: str = SAMPLES,
    training: bool = True,
) -> DataFrame:
    """Sample rows read under the manifest: required columns are checked first."""
    return scan_samples(spark, table_path(data_dir, table), m, training=training, columns=columns)


def time_columns(m: Manifest) -> list[str]:
    return [d.time_column for d in m.domains() if d.time is not None]


def policies(spark: SparkSession, data_dir: str, m: Manifest, table: str = SAMPLES) -> dict[str, str]:
    """Truncation policy per domain voted over the whole table."""
    rows = read_table(spark, data_dir, table).select(*time_columns(m))
    return infer_truncation_policy(rows, m)
