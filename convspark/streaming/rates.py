"""Per-user label rates over arriving samples, by event-time window.

Samples arrive as a file stream. Each is placed in a tumbling window of its
``timestamp`` (one day by default). Every micro-batch counts its own samples,
clicks (label type 1 or 2) and conversions (label type 2) per (user, window)
and writes them as a part of the table, which is the sum over all parts.

Counts add up, so the stream keeps no state: a sample is counted however late
it arrives, and the result doesn't depend on how files fall into batches.
Counting is combined map-side, so a user holding a tenth of the samples adds
one row per window and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.streaming.parts import MERGE_EVERY, read_parts, run_in_parts

COUNTS = ("n_samples", "n_clicks", "n_convs")


def windowed_label_counts(samples: DataFrame, window: str = "1 day") -> DataFrame:
    """Counts of samples, clicks and conversions per (user, window)."""
    lt = F.col("label_type")
    return (
        samples.groupBy("user_id", F.window(F.timestamp_seconds(F.col("timestamp")), window).alias("_window"))
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count_if(lt.isin(1, 2)).alias("n_clicks"),
            F.count_if(lt == 2).alias("n_convs"),
        )
        .select("user_id", F.unix_seconds(F.col("_window.start")).alias("window_start"), "n_samples", "n_clicks", "n_convs")
    )


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "window_start").agg(*(F.sum(c).alias(c) for c in COUNTS))


def rates_stream(stream: DataFrame, sink: str, checkpoint: str, window: str = "1 day", every: int = MERGE_EVERY) -> None:
    """Count the available input in micro-batches."""
    samples = stream.select("user_id", "timestamp", "label_type")
    run_in_parts(samples, lambda batch: windowed_label_counts(batch, window), _added, sink, checkpoint, every)


def current_window_rates(spark: SparkSession, sink: str) -> DataFrame:
    """The counts per (user, window) over all batches, with click and conversion rates."""
    return read_parts(spark, sink, _added).select(
        "user_id",
        "window_start",
        *COUNTS,
        (F.col("n_clicks") / F.col("n_samples")).alias("click_rate"),
        (F.col("n_convs") / F.col("n_samples")).alias("conv_rate"),
    )
