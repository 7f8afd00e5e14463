"""The text operators over whole tables of a data folder, one function ``(spark, data_dir)`` for each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.llm import (
    archives, byte_bpe, exact_copies, language, language_model, near_copies, near_vectors, packing, page_text, periodic_runs,
    quality, sharding, token_alignment,
)
from convspark.llm.common import fold
from convspark.session import work_path
from convspark.sources.samples import read_table

SHARDS = 8


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of the same label linked at a cosine of 0.93 or more, with their components."""
    return near_vectors.find_near_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def identify_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_language_model(docs.where(~held_out), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a language model of six sevenths of the documents."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def score_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents linked at a similarity of 0.85 or more of their three-word shingles, with their components."""
    return near_copies.find_near_copies(read_table(spark, data_dir, "documents"), words=3, percent=85)


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by equal text, white space aside."""
    return exact_copies.find_exact_copies(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids, as their count and digest, with the digest of the text decoded from them."""
    return byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over eight even shards, with the shard that each would have if there were one more."""
    tree = sharding.even_tree(SHARDS)
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), tree, sharding.with_new_region(tree))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 4096 tokens that hold every source in proportion, with digests for the ids."""
    return packing.pack_sequences(
        read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir)
    ).drop("ids")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words of every document: their number, the longest one, and digests of all and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    # the longest, then the first, then that of the smallest period
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"]))), 0)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select("doc_id", "runs", "collapsed", longest.alias("top")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start"),
        F.col("top.length"),
        F.col("top.period"),
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens by two tokenizers, grouped where both cut the text, and how usual the tokens' links are."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    aligned = token_alignment.align_tokens(
        docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    )
    n_groups = F.size("links").cast("long")
    described = aligned.select(
        "doc_id", "n_a", "n_b", n_groups.alias("n_groups"), n_groups.alias("n_links"), "links",
        F.when(n_groups > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return token_alignment.score_links(described).select(*columns)


def archive_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all web pages into compressed archives, in ``path`` or a new folder, and list the records read back from there."""
    target = path or work_path(spark, "archives", uuid.uuid4().hex)
    archives.write_archives(read_table(spark, data_dir, "pages"), target)
    return archives.read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
