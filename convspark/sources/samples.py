"""Read sample tables in source order: files by path name, rows in file order.

There is no row key in a sample table (user ids repeat), so the stable key is
the source position ``row_pos``: the file's offset plus ``_metadata.row_index``.
File offsets come from a footer-only count per file, a table with one row per
file that is small enough to broadcast.
"""

from __future__ import annotations

import os
from itertools import accumulate
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.manifest import Manifest

ROW_POS = "row_pos"
_FILE = "_src_file"
_INDEX = "_src_index"


class MissingInputError(ValueError):
    """Raised when an input path holds no Parquet files or lacks required columns."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``{name}.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every ``*.parquet`` file below ``path``; other files beside them (a manifest, notes) are skipped."""
    try:
        return (
            spark.read.option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
    except Exception as exc:  # Spark raises an analysis error for empty or missing folders
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            raise MissingInputError(f"no parquet files under {path}") from exc
        raise


def with_row_pos(
    df: DataFrame, columns: Sequence[str] | None = None, name: str = ROW_POS, first: int | None = None
) -> DataFrame:
    """Keep ``columns`` (all by default) and add each row's 0-based source position.

    ``df`` must come straight from a Parquet read (it needs ``_metadata``). With
    ``first``, only that many leading rows are kept and only the files that hold them are read.
    """
    keep = list(df.columns) if columns is None else list(columns)
    counts = df.select(F.col("_metadata.file_path").alias(_FILE)).groupBy(_FILE).count().collect()
    counts.sort(key=lambda r: r[_FILE])
    if first is not None:
        starts = accumulate((int(r["count"]) for r in counts), initial=0)
        counts = [r for r, start in zip(counts, starts) if start < first]
        df = df.where(F.col("_metadata.file_path").isin([r[_FILE] for r in counts]))
    located = df.select(*keep, F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_INDEX))
    if not counts:
        return located.withColumn(name, F.lit(None).cast("long")).drop(_FILE, _INDEX).limit(0)
    # one row per file: file-listing sized, like the list the driver already holds
    offsets, acc = [], 0
    for r in counts:
        offsets.append((r[_FILE], acc))
        acc += int(r["count"])
    if len(offsets) == 1:
        pos = F.col(_INDEX)
        out = located.withColumn(name, pos.cast("long"))
    else:
        spark = df.sparkSession
        off_df = spark.createDataFrame(offsets, f"{_FILE} string, _src_offset bigint")
        out = located.join(F.broadcast(off_df), _FILE).withColumn(name, (F.col("_src_offset") + F.col(_INDEX)).cast("long"))
        out = out.drop("_src_offset")
    if first is not None:
        out = out.where(F.col(name) < first)
    return out.drop(_FILE, _INDEX)


def require_columns(df: DataFrame, required: Iterable[str], what: str = "samples") -> None:
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingInputError(f"{what} lack required columns: {', '.join(missing)}")


def scan_samples(
    spark: SparkSession,
    path: str,
    manifest: Manifest | None = None,
    training: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a sample table under a manifest, with ``row_pos`` in source order.

    Fails when there are no Parquet files, or when ``user_id``, ``timestamp``,
    ``label_type`` (when training) or a manifest column is missing. ``columns``
    selects what to keep (``row_pos`` is always added); by default all.
    """
    raw = read_parquet(spark, path)
    required = ["user_id", "timestamp"] + (["label_type"] if training else [])
    if manifest is not None:
        required += manifest.columns()
    require_columns(raw, required)
    df = with_row_pos(raw, columns)
    return df.select(ROW_POS, *[c for c in df.columns if c != ROW_POS])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, plain (no source position)."""
    return read_parquet(spark, table_path(data_dir, name))


def read_manifest(spark: SparkSession, data_dir: str, name: str = "feature_manifest") -> Manifest:
    return Manifest.from_dataframe(read_table(spark, data_dir, name))


def read_positioned(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None, first: int | None = None
) -> DataFrame:
    """A table of a data folder with ``row_pos``, keeping ``columns`` (all by default) of all or the ``first`` rows."""
    df = with_row_pos(read_table(spark, data_dir, name), columns, first=first)
    return df.select(ROW_POS, *[c for c in df.columns if c != ROW_POS])


def read_schema_json(spark: SparkSession, path: str) -> Manifest:
    """The manifest of a dataset folder's schema file, in the compact layout; fails if a section is missing."""
    return Manifest.from_json("\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect()))
