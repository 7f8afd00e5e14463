"""Inferring a feature manifest from the columns and values of a raw sample table.

Feature columns are recognised by name: ``user_int_feats_N``,
``item_int_feats_N``, ``user_dense_feats_N`` and ``domain_X_seq_N``. Their
vocabularies and widths come from one global aggregate over the whole table
(``max`` of values, looking inside lists, and ``max(size)``), which Spark runs
as partial aggregates per task and one tiny final merge. The result is
reshaped to one row per feature inside Spark, so no data reaches the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from convspark.sources.samples import ROW_POS

# Name patterns of feature columns: (family, regex); the seq pattern also captures the domain letter.
COLUMN_PATTERNS = [
    ("user_int", re.compile(r"^user_int_feats_(\d+)$")),
    ("item_int", re.compile(r"^item_int_feats_(\d+)$")),
    ("user_dense", re.compile(r"^user_dense_feats_(\d+)$")),
    ("seq", re.compile(r"^domain_([A-Za-z0-9]+)_seq_(\d+)$")),
]

# Time lists hold Unix seconds; a value at or above this counts as a timestamp.
TIMESTAMP_MIN = 1_000_000_000
# Leading positive values of each list column examined by the time detection.
TIME_SAMPLE = 512


def classify_column(name: str) -> tuple[str, int, str | None] | None:
    """``(family, fid, domain)`` of a feature column name, or None for other columns."""
    for family, pattern in COLUMN_PATTERNS:
        m = pattern.match(name)
        if m:
            if family == "seq":
                return family, int(m.group(2)), f"seq_{m.group(1)}"
            return family, int(m.group(1)), None
    return None


def feature_columns(df: DataFrame) -> list[tuple[str, str, int, str | None]]:
    """``(column, family, fid, domain)`` of every feature column of ``df``, in column order."""
    out = []
    for name in df.columns:
        kind = classify_column(name)
        if kind is not None:
            out.append((name, *kind))
    return out


def _is_list(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def infer_feature_schema(rows: DataFrame) -> DataFrame:
    """One row per feature column: ``column, family, fid, domain, vocab, dim``.

    ``vocab = max(0, largest non-null value) + 1`` (inside lists too), null for
    dense lists; ``dim = max(1, longest list)`` for list columns, 1 for scalars,
    null for history lists. A column without values has vocab 1 and dim 1.
    """
    feats = feature_columns(rows)
    if not feats:
        raise ValueError("no feature columns to infer a manifest from")
    aggs: list[Column] = []
    for i, (name, family, _, _) in enumerate(feats):
        c = F.col(name)
        is_list = _is_list(rows, name)
        if family != "user_dense":
            largest = F.array_max(c) if is_list else c
            aggs.append(F.max(largest.cast("long")).alias(f"_max{i}"))
        if is_list and family != "seq":
            aggs.append(F.max(F.array_size(c)).alias(f"_len{i}"))
    summary = rows.agg(*aggs)

    entries = []
    for i, (name, family, fid, domain) in enumerate(feats):
        if family == "user_dense":
            vocab = F.lit(None).cast("long")
        else:
            vocab = F.greatest(F.coalesce(F.col(f"_max{i}"), F.lit(0).cast("long")), F.lit(0).cast("long")) + F.lit(1)
        if family == "seq":
            dim = F.lit(None).cast("int")
        elif _is_list(rows, name):
            dim = F.greatest(F.coalesce(F.col(f"_len{i}"), F.lit(0)), F.lit(1)).cast("int")
        else:
            dim = F.lit(1)
        entries.append(
            F.struct(
                F.lit(name).alias("column"),
                F.lit(family).alias("family"),
                F.lit(fid).cast("int").alias("fid"),
                F.lit(domain).cast("string").alias("domain"),
                vocab.cast("long").alias("vocab"),
                dim.cast("int").alias("dim"),
            )
        )
    return summary.select(F.explode(F.array(*entries)).alias("f")).select("f.*")


def positive_values(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """The number of rows, and of positive values in each history list column."""
    names = [name for name, family, _, _ in feature_columns(rows) if family == "seq"]
    counts = [F.sum(F.array_size(F.filter(F.col(c).cast("array<long>"), lambda v: v > 0))).alias(c) for c in names]
    found = rows.agg(F.count("*").alias("_rows"), *counts).first()
    return found["_rows"], {c: found[c] or 0 for c in names}


def detect_time_feature(rows: DataFrame) -> DataFrame:
    """Per history domain, the list column holding Unix timestamps: ``domain, ts_fid, hits``.

    For each list column the first 512 positive values in source order (rows
    by ``row_pos``, elements in stored order) are examined; ``hits`` counts
    those at or above 1e9. ``ts_fid`` is the column with most hits, ties to
    the lowest fid, and null (with 0 hits) when no column has a hit.

    Only the leading rows matter: each row with a positive value contributes
    at least one, so the first 512 such rows per column suffice. Spark keeps
    those with a per-task group limit before the shuffle, so the exchange
    moves at most 512 rows per column and task.
    """
    seqs = [(name, fid, domain) for name, family, fid, domain in feature_columns(rows) if family == "seq"]
    if not seqs:
        raise ValueError("no history list columns")
    unpivoted = rows.select(
        ROW_POS,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column"),
                        F.lit(fid).cast("int").alias("fid"),
                        F.lit(domain).alias("domain"),
                        F.filter(F.col(name).cast("array<long>"), lambda v: v > 0).alias("pos_values"),
                    )
                    for name, fid, domain in seqs
                ]
            )
        ).alias("s"),
    ).select(ROW_POS, "s.*")
    with_values = unpivoted.filter(F.array_size("pos_values") > 0)
    by_column = Window.partitionBy("column").orderBy(ROW_POS)
    leading = with_values.withColumn("_rn", F.row_number().over(by_column)).filter(F.col("_rn") <= TIME_SAMPLE)
    # positive values in earlier leading rows of the same column, then what this row may still add
    before = F.coalesce(
        F.sum(F.array_size("pos_values")).over(by_column.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    taken = leading.withColumn("_room", F.greatest(F.lit(TIME_SAMPLE) - before, F.lit(0))).withColumn(
        "_kept", F.slice("pos_values", 1, F.col("_room"))
    )
    per_row = taken.select(
        "domain", "fid", F.array_size(F.filter("_kept", lambda v: v >= F.lit(TIMESTAMP_MIN))).cast("long").alias("_hits")
    )
    per_column = per_row.groupBy("domain", "fid").agg(F.sum("_hits").alias("hits"))
    all_columns = rows.sparkSession.createDataFrame([(d, f) for _, f, d in seqs], "domain string, fid int")
    scored = all_columns.join(per_column, ["domain", "fid"], "left").withColumn(
        "hits", F.coalesce(F.col("hits"), F.lit(0).cast("long"))
    )
    best = scored.groupBy("domain").agg(
        F.max_by(F.struct("fid", "hits"), F.struct(F.col("hits"), -F.col("fid"))).alias("b")
    )
    has_hit = F.col("b.hits") > 0
    return best.select(
        "domain",
        F.when(has_hit, F.col("b.fid")).cast("int").alias("ts_fid"),
        F.when(has_hit, F.col("b.hits")).otherwise(F.lit(0)).cast("long").alias("hits"),
    )


def manifest_with_time(schema: DataFrame, times: DataFrame) -> DataFrame:
    """Add ``is_time`` (the detected time list of its domain) and ``prefix`` to an inferred manifest."""
    joined = schema.join(times.select("domain", "ts_fid"), "domain", "left")
    prefix = F.when(
        F.col("family") == "seq", F.regexp_extract(F.col("column"), r"^(.*)_\d+$", 1)
    ).cast("string")
    return joined.select(
        "column", "family", "fid", "domain", "vocab", "dim",
        ((F.col("family") == "seq") & F.col("ts_fid").isNotNull() & (F.col("fid") == F.col("ts_fid"))).alias("is_time"),
        prefix.alias("prefix"),
    )
