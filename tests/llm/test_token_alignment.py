"""Aligned tokens against the tokenizers' own ids of whole texts, on invented texts with odd characters."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor

from convspark.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PIECES = SentencePieceProcessor(model_file=FILES[1])
PARTS = [
    "a", "the", " ", "  ", "   ", "\n", "\t", "é", "漢", "字", "😀", "'s", "ing", "22", "--", "\x00", "\x1c", "\x85", "\xa0", "　", "▁",
    "<s>", "<|endoftext|>", "<0x41>", "ﬁ", "안녕", ".", "Wor", "ld", "\r\n", "½", "².", ", ", ".", "\n", "word", "’s", "é.", "ß", "…",
]


def by_bytes(aligner: token_alignment.Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """The groups between byte offsets where tokens of the whole text end by both tokenizers."""
    if not text:
        return []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, PIECES.encode(text)
    raw = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if any(b"".join(tokens) != (" " + text).encode() for tokens in raw):
        return []
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in raw)
    cuts = [0, *sorted({*a_ends} & {*b_ends})]
    return [
        ([i for i, e in zip(a, a_ends) if low < e <= high], [i for i, e in zip(b, b_ends) if low < e <= high])
        for low, high in zip(cuts, cuts[1:])
    ]


def made_up_texts() -> list[str | None]:
    rnd = random.Random(2)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randrange(1, 14))) for _ in range(1500)]
    return [*texts, "", None, " ", "   ", "a  ", "\n ", "\n  a", "a\n  b", "long" * 4_000, "stone river " * 600]


def test_groups_equal_those_of_whole_texts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, groups int").repartition(3)
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, *FILES).collect()}
    aligner, some = token_alignment.Aligner(*FILES), 0
    for i, text in enumerate(texts):
        groups = by_bytes(aligner, text)
        assert found[i]["groups"] == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert [tuple(link) for link in found[i]["links"]] == [(a[-1], b[-1]) for a, b in groups]
        assert (found[i]["n_a"], found[i]["n_b"]) == tuple(sum(len(g[k]) for g in groups) for k in (0, 1))
        some += bool(groups)
    assert some > 1000
    assert token_alignment.align_tokens(docs.limit(0), *FILES).count() == 0


def test_a_token_across_two_characters_joins_their_groups(spark):
    # made up: the byte tokenizer has a token of the first letter's last byte and the second letter's first
    found = token_alignment.align_tokens(spark.createDataFrame([("К镇",)], "text string"), *FILES).first()
    assert (found["n_a"], found["n_b"], len(found["links"]), found["groups"].count(";")) == (4, 2, 1, 0)


def check_scores(spark):
    aligner = token_alignment.Aligner(*FILES)
    texts = made_up_texts()[::3] + ["the stone", "the stone", None]
    links = [[(a[-1], b[-1]) for a, b in by_bytes(aligner, t)] for t in texts]
    counts = Counter(link for one in links for link in one)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = sorted((sum(counts[k] == most[k[1]] for k in one), sum(counts[k] for k in one)) for one in links)
    docs = spark.createDataFrame([(7, t, 0) for t in texts], "doc_id long, text string, n_best int").repartition(3)
    found = token_alignment.score_links(token_alignment.align_tokens(docs, *FILES))
    assert sorted((r["n_best"], r["count_sum"]) for r in found.collect()) == want


def test_links_are_counted_over_the_whole_table(spark):
    check_scores(spark)


def test_links_beyond_the_frequent_ones_are_counted_too(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", 20)
    check_scores(spark)
