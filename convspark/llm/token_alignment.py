"""Where two tokenizers cut the same text, and which of their tokens go together.

Both tokenizers join adjacent parts of a text in a fixed order, the best ranked pair first. Most texts are encoded by
those ranks, which is several times faster than the tokenizers themselves. These encode the texts with rare characters, with
long white space and, for the pieces, with several spaces in a row, whose pairs all have the same rank.
The tokens of both cover the same bytes, so their common ends are found for many texts at once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from convspark.llm.byte_bpe import SPLIT_PATTERN
from convspark.llm.common import with_text_columns, written

_LONG_SPACE = re.compile(r"\s{1000}")
# pairs of tokens whose counts every task holds; the others are joined
FREQUENT_LINKS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it can be seen, else one from 256 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Ranks:
    """Encodes texts by joining bytes in the order of ``joined``, after ``pattern`` has split them; ``ids`` has the id of each token."""

    def __init__(self, pattern: str, joined: list[bytes], ids: dict[bytes, int]):
        tokens = list(dict.fromkeys([*(bytes([b]) for b in range(256)), *joined]))
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks={t: rank for rank, t in enumerate(tokens)}, special_tokens={}
        )
        self.ids = np.array([ids.get(t, 0) for t in tokens], dtype=np.int32)

    def __call__(self, text: str) -> np.ndarray:
        return self.ids[self.encoding.encode_ordinary(text)]


class Aligner:
    """The tokens of texts by two tokenizers, grouped where both cut."""

    def __init__(self, byte_tokenizer: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are parallel already, and each thread would hold memory of its own
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        model = ModelProto()
        with open(pieces, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # texts come with the space before them
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        letters = _byte_letters()
        self.a_bytes = {i: bytes(letters.get(c, 63) for c in token) for token, i in self.a.get_vocab().items()}
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_ranks, self.b_ranks = self._byte_ranks(byte_tokenizer, letters), self._piece_ranks()
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        # every id with what may follow it in writing
        self.written = pa.array([f"{i}{mark}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for mark in (",", "|", ";", "")])

    def _byte_ranks(self, path: str, letters: dict[str, int]) -> Ranks:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if letters.keys() >= set(token)}
        return Ranks(SPLIT_PATTERN, [bytes(letters[c] for c in token) for token in merges], ids)

    def _piece_ranks(self) -> Ranks:
        b = self.b
        usual = [i for i in range(b.get_piece_size()) if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i))]
        usual.sort(key=lambda i: -b.get_score(i))
        # ASCII characters without a piece are single bytes, which nothing joins
        single = {b.id_to_piece(i) for i in usual if len(b.id_to_piece(i)) == 1} - {"▁"} | set(map(chr, range(128)))
        self.rare = re.compile(f"[^{re.escape(''.join(sorted(single)))}]")
        # the bytes of a character come together before anything else
        characters = [c.encode()[:n] for c in sorted(single) for n in range(2, len(c.encode()) + 1)]
        ids = {self.b_bytes[i]: i for i in [*filter(b.is_byte, range(b.get_piece_size())), *usual]}
        return Ranks(" ?[^ ]+| ", [*characters, *(self.b_bytes[i] for i in usual)], ids)

    def encode(self, text: str) -> tuple[np.ndarray | list[int], np.ndarray | list[int]]:
        """The ids by both; none if those of a tokenizer don't give the text back."""
        usual = not self.rare.search(text) and not _LONG_SPACE.search(text)
        if usual and "  " not in text:
            return self.a_ranks(text), self.b_ranks(text)
        a = self.a_ranks(text) if usual else self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b, raw = self.b.encode(text, num_threads=1), text.encode()
        same = b"".join(map(self.b_bytes.__getitem__, b)) == raw and (usual or b"".join(map(self.a_bytes.__getitem__, a)) == raw)
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
        """The groups, links and numbers of tokens of each text, with a space put before it."""
        encoded = [self.encode(" " + text) if text else ([], []) for text in texts]
        n_a, n_b = (np.array([len(ids[k]) for ids in encoded], dtype=np.int64) for k in (0, 1))
        a, b = (np.concatenate([np.empty(0, dtype=np.int32), *(ids[k] for ids in encoded)]).astype(np.int32) for k in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros(1 + (int(a_ends[-1]) if len(a) else 0), dtype=bool)
        ends[b_ends] = True
        # the last token of each group
        last_a = np.flatnonzero(ends[a_ends])
        last_b = np.searchsorted(b_ends, a_ends[last_a])
        pairs = pa.StructArray.from_arrays([pa.array(a[last_a]), pa.array(b[last_b])], ["a", "b"])
        bounds = np.concatenate([[0], np.searchsorted(last_a, np.cumsum(n_a))]).astype(np.int32)
        return self._write(a, b, last_a, last_b, n_a, n_b), pa.ListArray.from_arrays(bounds, pairs), n_a, n_b

    def _write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
        """The groups of each text in writing."""
        marks_a, marks_b = np.zeros(len(a), dtype=np.int32), np.zeros(len(b), dtype=np.int32)
        marks_a[last_a], marks_b[last_b] = 1, 2
        marks_b[np.cumsum(n_b)[n_b > 0] - 1] = 3
        # tokens are written after those of the groups before, and in a group those of the second after those of the first
        order = np.empty(len(a) + len(b), dtype=np.int32)
        before = np.concatenate([[0], last_b + 1])[:-1]
        order[np.arange(len(a)) + np.repeat(before, np.diff(last_a, prepend=-1))] = 4 * a + marks_a
        order[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = 4 * b + marks_b
        tokens = self.written.take(pa.array(order))
        starts = np.frombuffer(tokens.buffers()[1], dtype=np.int32)[: len(order) + 1] if len(order) else np.zeros(1, dtype=np.int32)
        bounds = starts[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        return pa.StringArray.from_buffers(len(n_a), pa.py_buffer(bounds), tokens.buffers()[2] or pa.py_buffer(b""))


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, pieces: str) -> Aligner:
    """One for all tasks of a worker process, as the vocabularies take a while to read."""
    return Aligner(byte_tokenizer, pieces)


def align_tokens(docs: DataFrame, byte_tokenizer: str, pieces: str) -> DataFrame:
    """``docs`` with the tokens that two tokenizers make of each whole ``text``, grouped where both cut it.

    ``byte_tokenizer`` is the file of a byte-level BPE, ``pieces`` that of a piece model with byte fallback. Adds

    * ``groups``: for each stretch from one common end to the next, the ids by both, written as ``a1,a2|b1;a3|b2,b3``;
    * ``links``: the ids ``a`` and ``b`` that end each group together;
    * ``n_a`` and ``n_b``: the numbers of tokens.

    Special tokens in a text are plain text. A null or empty text has no tokens, nor has one that the ids of a tokenizer
    don't give back byte by byte. Other columns of these names are replaced; repeated rows stay, and an empty table gives no rows.
    """
    added = "groups string, links array<struct<a: int, b: int>>, n_a bigint, n_b bigint"
    return with_text_columns(docs, added, lambda: _aligner(byte_tokenizer, pieces).align)


def score_links(aligned: DataFrame) -> DataFrame:
    """How usual each row's ``links`` are in the whole table, as ``align_tokens`` gives them.

    Adds ``n_best`` (links that no other link of the same id ``b`` outnumbers in the table) and ``count_sum`` (how often each
    link occurs in the table, summed over the row's links), both 0 without links. Columns of these names are replaced.
    """
    added = ["n_best", "count_sum"]
    rows = written(aligned.drop(*added).withColumn("_row", F.monotonically_increasing_id()), "links")
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.a", "link.b")
    # per id b there are at most as many rows as ids a
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    counts = written(counts.select("a", "b", "n", best.cast("long").alias("best")), "link-counts")
    frequent = counts
    parts = []
    if counts.count() > FREQUENT_LINKS:
        frequent = written(counts.orderBy(F.desc("n"), "a", "b").limit(FREQUENT_LINKS), "frequent-links")
        rare = counts.join(frequent, ["a", "b"], "left_anti")
        others = links.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
        parts.append(others.join(rare, ["a", "b"]))
    parts.append(links.join(F.broadcast(frequent), ["a", "b"]))
    total = reduce(DataFrame.unionByName, parts).groupBy("_row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return rows.drop("links").join(total, "_row", "left").drop("_row").fillna(0, added)
