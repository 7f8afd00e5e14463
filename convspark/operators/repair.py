"""Repairing sample tables: events of the future out of the histories, re-sent rows dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from convspark.manifest import Manifest
from convspark.operators.histories import drop_future_events
from convspark.session import checkpointed
from convspark.sources.samples import ROW_POS


def without_future_events(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Every domain's lists without positions at or after the row's time, and ``n_removed``, the time entries removed."""
    removed = F.lit(0).cast("long")
    for domain in manifest.domains():
        if domain.time is not None:
            late = F.filter(F.col(domain.time_column), lambda t: t >= F.col("timestamp"))
            removed = removed + F.coalesce(F.size(late), F.lit(0))
    rows = rows.withColumn("n_removed", removed)
    for domain in manifest.domains():
        if domain.time is not None:
            rows = drop_future_events(rows, domain.time_column, domain.side_columns)
    return rows


def content_digest(rows: DataFrame, columns: list[str]) -> Column:
    """A digest of a row's columns in which null equals null, NaN equals NaN and 0.0 equals -0.0; the order in lists counts."""

    def exact(name: str) -> Column:
        kind, c = rows.schema[name].dataType, F.col(name)
        if isinstance(kind, (FloatType, DoubleType)):
            c = c + F.lit(0.0).cast(kind)  # turns -0.0 into 0.0
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, (FloatType, DoubleType)):
            c = F.transform(c, lambda x: x + F.lit(0.0).cast(kind.elementType))
        return c.alias(name)

    return F.sha2(F.to_json(F.struct(*(exact(c) for c in columns))), 256)


def first_of_each(rows: DataFrame) -> DataFrame:
    """``row_pos``, ``timestamp`` and ``n_removed`` of the rows that stay: of rows with equal columns, the first in source order."""
    content = [c for c in rows.columns if c not in (ROW_POS, "n_removed")]
    narrow = rows.select(ROW_POS, "timestamp", "n_removed", F.unhex(content_digest(rows, content)).alias("_digest"))
    first = narrow.groupBy("_digest").agg(F.min(F.struct(ROW_POS, "timestamp", "n_removed")).alias("first"))
    return checkpointed(first.select("first.*"))
