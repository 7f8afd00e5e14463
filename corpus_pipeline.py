"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the pieces of the packed sequences.
``run`` writes every stage's result as Parquet and reads it again for the next one.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.llm.common import may_be_among, written
from convspark.llm.exact_copies import find_exact_copies
from convspark.llm.language import UNDETERMINED, fit_language_model, identify_language
from convspark.llm.near_copies import find_near_copies
from convspark.llm.packing import pack_sequences
from convspark.llm.quality import fit_quality_model, score_quality
from convspark.sources.samples import read_table

# below this probability of its likeliest language, a text counts as written in none
LANGUAGE_CONFIDENCE = 0.5


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter, or with a null text, go.

    Where no document names its language, there is nothing to tell by, and all stay. An empty table stays empty; all columns
    are kept, whatever their names.
    """
    model = fit_language_model(docs, _tokenizer("piece_bpe_32k.model"))
    if not model.languages:
        return docs
    found = identify_language(docs.withColumn("_row", F.struct(*docs.columns)).select("text", "_row"), model)
    sure = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LANGUAGE_CONFIDENCE)
    return found.where(sure).select("_row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels of ``data_dir``, doesn't predict as bad.

    Where the labels don't tell good from bad texts, all stay. Columns, also those named as in the labels, are kept.
    """
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    if not (model.good and model.bad):
        return docs
    found = score_quality(docs.withColumn("_row", F.struct(*docs.columns)).select("text", "_row"), model)
    return found.where("predicted = 1").select("_row.*")


def _one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """The row with the smallest id of each group that ``find`` makes of ``docs`` and names in its column ``group``.

    Ids may repeat, so each row is known by a number of its own, which is written with it to stay the same.
    """
    rows = written(docs.withColumn("_number", F.monotonically_increasing_id()), "rows")
    found = find(rows.select(F.col("_number").alias("doc_id"), "text"))
    found = written(found.select(F.col("doc_id").alias("_number"), F.col(group).alias("_group")), "groups")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_number"))
    kept = found.join(rows.select("_number", "doc_id"), "_number").groupBy("_group").agg(smallest.alias("row"))
    dropped = written(found.select("_number").join(kept.select("row._number"), "_number", "left_anti"), "dropped")
    suspected = may_be_among(dropped)(F.col("_number"))
    return rows.where(~suspected).select(*docs.columns).union(
        rows.where(suspected).join(dropped, "_number", "left_anti").select(*docs.columns)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text, white space aside."""
    return _one_of_each(docs, find_exact_copies, "keep_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is linked by a similarity of 0.8 or more of five-word shingles."""
    return _one_of_each(docs, partial(find_near_copies, words=5, percent=80), "component_id")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of training sequences of at most 4096 tokens, with every source in proportion."""
    return pack_sequences(docs, _tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
