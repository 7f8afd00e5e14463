"""Byte-level BPE encoding in linear time, and decoding.

Merging by rank gives the one sequence of tokens in which every adjacent pair is
itself what merging gives for the two together. So a word is encoded by taking
the longest token at each place, checking it against the token before, and going
back to a shorter one where they don't fit. Which pairs fit is remembered. Bytes are
read as Latin-1 characters, so that one automaton finds all tokens in a word.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# splits text into the words that are encoded separately
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED = 400_000

_ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(dict):
    """Ids per word, as little-endian unsigned 32-bit integers; a new word is encoded when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        if len(self) > _CACHED:
            self.clear()
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        whole = self.ranks.get(raw)
        ids = np.array([whole] if whole is not None else self._backtrack(raw), dtype="<u4").tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids

    def _backtrack(self, raw: bytes) -> list[int]:
        starting: list[list[tuple[int, int]]] = [[] for _ in raw]
        for end, match in self.automaton.iter(raw.decode("latin-1")):
            starting[end + 1 - match[0]].append(match)
        taken: list[tuple[int, int]] = []
        tried, at = [len(s) for s in starting], 0  # of the tokens at a place, those longer than this are ruled out
        dead = bytearray(len(raw) + 1)
        while at < len(raw):
            while tried[at]:
                size, token = starting[at][tried[at] - 1]
                if not dead[at + size] and (not taken or self._fit(taken[-1][1], token)):
                    break
                tried[at] -= 1
            if tried[at]:
                taken.append((size, token))
                at += size
                if at < len(raw):
                    tried[at] = len(starting[at])
            elif taken:
                dead[at] = 1
                at -= taken.pop()[0]
            else:
                raise ValueError("the vocabulary has no token for a single byte of the text")
        return [token for _, token in taken]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together gives just these two."""
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) > 4 * _CACHED:
                self.fits.clear()
            found = self.fits[left, right] = self._merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return found

    def _merge(self, raw: bytes) -> list[int]:
        parts = [raw[i : i + 1] for i in range(len(raw))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.tokens) + 256) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best >= len(self.tokens) + 256:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``), then decode the ids again.

    Returns per row: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded bytes), both in
    lower-case hex. A null text is an empty one, with no tokens; repeated rows
    stay; an empty table gives no rows.
    """
    # the vocabulary: a few tens of thousands of tokens, whatever the input
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch["text"]:
                ids = pairs.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(pairs.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, _ENCODED)
