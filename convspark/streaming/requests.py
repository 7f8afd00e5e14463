"""Structured Streaming jobs over arriving scoring requests.

Both jobs read the request table as a file stream and keep their progress in
a checkpoint folder below the shared work folder, so a stopped and restarted
query resumes where it stopped: files already committed are not read again
and nothing committed is lost.

* ``featurize_stream`` is stateless: each micro-batch is featurized with a
  manifest and truncation policy fixed before the stream starts, and appended
  to a Parquet file sink, whose commit log makes the output exactly-once.
* ``score_stream`` scores each row with a saved model. Each micro-batch writes its
  users' sums of probabilities and row counts as a part of the table, and a user's
  mean follows from the sums over all parts.
"""

from __future__ import annotations

import os
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.functions.scores import clamp_probability, sigmoid
from convspark.manifest import DEFAULT_MAX_LENS, Manifest
from convspark.operators import features as feat
from convspark.operators import model as mdl
from convspark.sources.samples import read_parquet
from convspark.streaming.parts import MERGE_EVERY, read_parts, run_in_parts


# input of a micro-batch: many small files go together, so that a backlog takes few batches
BATCH_BYTES = 64 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def request_stream(spark: SparkSession, path: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The Parquet files of a table as a stream, files of about ``bytes_per_batch`` (one at least) per micro-batch.

    A table folder is watched for new ``*.parquet`` files at any depth, as batch reads find them; a table stored as
    one file is read by watching its folder for that file name.
    """
    schema = read_parquet(spark, path).schema
    if _is_dir(spark, path):
        folder, pattern = path, "*.parquet"
    else:
        folder, pattern = os.path.dirname(path), os.path.basename(path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", folder == path)
        .parquet(folder)
    )


def featurized_requests(stream: DataFrame, manifest: Manifest, policies: Mapping[str, str],
                        max_lens: Mapping[str, int] | None = None) -> DataFrame:
    """Per request: user, time, label (0), calendar features and domain lengths."""
    full = feat.featurize(stream, manifest, policies, max_lens or DEFAULT_MAX_LENS, training=False,
                          keep=["user_id", "timestamp"])
    return full.select(
        "user_id", "timestamp", "label", "hour_of_day", "day_of_week", *[f"{d.name}_len" for d in manifest.domains()]
    )


def featurize_stream(stream: DataFrame, manifest: Manifest, policies: Mapping[str, str], sink: str, checkpoint: str,
                     max_lens: Mapping[str, int] | None = None) -> None:
    """Featurize arriving requests into a Parquet sink until the available input is consumed."""
    out = featurized_requests(stream, manifest, policies, max_lens)
    query = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def score_stream(stream: DataFrame, model_dir: str, sink: str, checkpoint: str, every: int = MERGE_EVERY) -> None:
    """Score arriving requests with a saved model and keep a running mean probability per user."""
    spark = stream.sparkSession
    model, manifest, settings = mdl.load(spark, model_dir)
    featurized = mdl.featurize_for(stream, manifest, settings, training=False, keep=["user_id"])
    scored = mdl.score(model, featurized, manifest, settings, keep=["user_id"])

    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
            F.sum(sigmoid(F.col("logit"))).alias("prob_sum"), F.count(F.lit(1)).alias("n_rows")
        )

    run_in_parts(scored, sums, _added, sink, checkpoint, every)


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("user_id").agg(F.sum("prob_sum").alias("prob_sum"), F.sum("n_rows").alias("n_rows"))


def current_user_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Each user's mean probability over all batches, clamped, with the row count."""
    return read_parts(spark, sink, _added).select(
        "user_id", clamp_probability(F.col("prob_sum") / F.col("n_rows")).alias("score"), "n_rows"
    )
