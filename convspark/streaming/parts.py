"""A table that a stream adds to, one part per micro-batch, merged from time to time.

Every micro-batch writes its own rows to ``batch_id=N``, overwritten when the batch is
replayed after a failure. The table is the merge of all parts. So that reads don't
go over every batch ever written, each ``MERGE_EVERY`` batches the parts so far are merged
into ``upto=N``. Reads then start from the last of these that is complete. Parts that it covers
are no longer read and can be removed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 50

# brings rows of several parts together; rows merged before may be merged again
Merge = Callable[[DataFrame], DataFrame]


def _complete(spark: SparkSession, sink: str, kind: str) -> list[int]:
    """Numbers of the ``kind=N`` folders whose writing ended."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(sink).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(sink)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path(sink))]
    return sorted(
        int(name.split("=")[1]) for name in names if name.startswith(f"{kind}=") and fs.exists(path(f"{sink}/{name}/_SUCCESS"))
    )


def _parts(spark: SparkSession, sink: str, last: int | None = None) -> DataFrame | None:
    """Rows of the latest merged part below batch ``last`` and of all batches after it up to ``last``; of all without ``last``."""
    merged = [n for n in _complete(spark, sink, "upto") if last is None or n < last]
    start = merged[-1] if merged else -1
    batches = [n for n in _complete(spark, sink, "batch_id") if n > start and (last is None or n <= last)]
    folders = [f"upto={start}"] * bool(merged) + [f"batch_id={n}" for n in batches]
    # one scan for each folder, so that none adds a partition column; there are no more than MERGE_EVERY
    return reduce(DataFrame.unionByName, (spark.read.parquet(os.path.join(sink, f)) for f in folders)) if folders else None


def add_part(rows: DataFrame, sink: str, batch_id: int, merge: Merge, every: int = MERGE_EVERY) -> None:
    """Write the rows of a micro-batch, and merge the parts so far if it is time."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    if (batch_id + 1) % every == 0:
        merge(_parts(spark, sink, batch_id)).write.mode("overwrite").parquet(os.path.join(sink, f"upto={batch_id}"))


def read_parts(spark: SparkSession, sink: str, merge: Merge) -> DataFrame:
    """The table as of the last complete micro-batch."""
    rows = _parts(spark, sink)
    if rows is None:
        raise ValueError(f"no batch has been written to {sink}")
    return merge(rows)


def run_in_parts(
    stream: DataFrame, rows_of: Callable[[DataFrame], DataFrame], merge: Merge, sink: str, checkpoint: str, every: int = MERGE_EVERY
) -> None:
    """Write ``rows_of`` each micro-batch of the available input as a part of the table in ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_part(rows_of(batch), sink, batch_id, merge, every)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch).trigger(availableNow=True).start()
    )
    query.awaitTermination()
