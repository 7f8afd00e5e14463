"""The corpus pipeline's stages, each on what the one before it kept."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_copies(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, odd), name)
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.pack(spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == before
    assert docs.where("text is null").count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays_though_ids_repeat(spark, stage):
    rows = [(2, "stone"), (1, "stone"), (2, "river"), (3, "garden"), (3, "garden"), (None, "paper"), (None, "paper"), (None, "river")]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "stone"), (2, "river"), (3, "garden"), (None, "paper")]


def test_a_corpus_without_labels_is_not_emptied(spark, tmp_path):
    """Invented documents; two columns have names that the stages use."""
    rows = [(i, f"stone river garden paper light number {i} " * 9, None, 0, "x") for i in range(30)] + [(99, "long text " * 40_000, None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, score string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_good_quality):
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns and stage(spark, docs, str(tmp_path)).count() == 31
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int").write.mode("append").parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 31


def test_an_empty_table_passes_all_stages(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, odd), name)
        assert docs.count() == 0
