"""Mixture-controlled packing of documents into fixed-length token sequences.

Each source is a queue of its documents' tokens, and every sequence is a window
that serves all queues by their target share: their share of all tokens, so that
no queue runs dry before the others. A queue's due is a fraction of a token more or less than
it can get; that deficit is carried to the next window. Carried along, the tokens
source s has had after k of K windows are floor(k * T_s / K), so any task can place
any document from the queue totals alone, and no task needs to run through the windows
in order.

The smaller sources share a queue, which is halved again and again down to single
sources. Each half has had its part of what both have had, so every stretch of the
queue holds all of its sources in proportion. With target proportions other than the
natural ones, queues do run dry; from then on the others keep their proportions.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convspark.llm.common import written

# the largest sources, and those with a target, have a queue each; all others share the last one
MAX_QUEUES = 64
_CACHED_WORDS = 700_000
_MARK = b"\x01"  # a word of one byte has one id, which only words with that byte can have

# western European letters, then maybe ASCII punctuation: the split pattern makes one or two pieces of such a word
_PLAIN_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{-~]*)")
_PIECE_END = "\0"

_TOKENS = "part int, doc_id long, source string, n long, source_start long, ids binary"
_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, "
    "ids array<int>"
)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranked_merges(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The merges of a byte-level tokenizer with word ends as ranks of byte strings, and the id of each rank.

    The end of a piece is a byte of its own here, which joins the letter before it first of all.
    """
    model, letters = json.loads(definition)["model"], _byte_letters()
    suffix, vocab = model["end_of_word_suffix"], model["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    tokens = [*letters, *(c + suffix for c in letters), *map("".join, merges)]
    ranks = {
        bytes(letters[c] for c in t.removesuffix(suffix)) + (_PIECE_END.encode() if t.endswith(suffix) else b""): rank
        for rank, t in enumerate(tokens)
    }
    pieces = tiktoken.Encoding("pieces", pat_str=r"[^\x00\x01]+\x00|\x01", mergeable_ranks=ranks, special_tokens={})
    return pieces, np.array([vocab[t] for t in tokens], dtype="<u4")


class WordEncoder:
    """Ids of texts under a byte-level tokenizer with word ends that drops white space and case.

    It remembers the ids of words. Plain new words are encoded by ranks, which is
    several times faster; all others by the tokenizer itself.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # in a text, a special token's name is ordinary text
        self.mark_id = self._ids(_MARK)[0]
        self.pieces, self.id_of_rank = ranked_merges(definition)
        self.mark_rank = self.pieces.encode_ordinary(_MARK.decode())[0]
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)  # without places in the text
        return np.array(found[0].ids, dtype="<u4")

    def _remember(self, words: list[bytes], ids: np.ndarray, marks: np.ndarray) -> None:
        """Keep the ids of ``words``, which lie in ``ids`` with a mark after each."""
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * marks).tolist(), strict=True):
            self.known[word] = raw[start:end]
            start = end + 4

    def _learn(self, new: set[bytes]) -> None:
        plain, pieces, others = [], [], []
        for word, text in zip(new, b" ".join(new).decode().split(" ")):
            if found := _PLAIN_WORD.fullmatch(text):
                letters, rest = found.groups()
                plain.append(word)
                pieces.append(f"{letters}\0{rest}\0\1" if rest else f"{letters}\0\1")
            elif _MARK in word:
                self.known[word] = self._ids(word).tobytes()
            else:
                others.append(word)
        ranks = np.array(self.pieces.encode_ordinary("".join(pieces).lower()), dtype=np.int64)
        self._remember(plain, self.id_of_rank[ranks], np.flatnonzero(ranks == self.mark_rank))
        ids = self._ids(b" ".join(w + b" " + _MARK for w in others))
        self._remember(others, ids, np.flatnonzero(ids == self.mark_id))

    def __call__(self, texts: list[bytes]) -> Iterator[bytes]:
        """Per text, its ids as little-endian unsigned 32-bit integers."""
        split = [text.lower().split() for text in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        if new := set().union(*split).difference(self.known):
            self._learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of every document with ``end_id`` after them, and where they start among those of its part and source."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, starts = TaskContext.get().partitionId(), WordEncoder(definition.value), {}
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [x + end for x in encoder(some["text"].to_pylist())]
                sources, counts, firsts = some["source"].to_pylist(), [len(x) // 4 for x in ids], []
                for source, n in zip(sources, counts):
                    firsts.append(starts.get(source, 0))
                    starts[source] = firsts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(ids), pa.int32()), some["doc_id"], some["source"],
                        pa.array(counts, pa.int64()), pa.array(firsts, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    names=["part", "doc_id", "source", "n", "source_start", "ids"],
                )

    return rows.mapInArrow(encode, _TOKENS)


def served(k, total: int, windows: int):
    """Tokens that a queue of ``total`` tokens has had before window ``k``: its due, rounded down."""
    return k * (total // windows) + k * (total % windows) // windows


def stretches(sizes: list[int], weights: list[float], length: int) -> list[tuple[int, list[int]]]:
    """Windows, and tokens of each queue in them, from the start until a queue runs dry, then until the next one does.

    Queues of weight 0 come last, in their natural proportion.
    """
    left, found = list(sizes), []
    while any(left):
        active = [w if n else 0 for w, n in zip(weights, left)]
        if not any(active):
            active = list(left)
        lasts = min(n / w for n, w in zip(left, active) if w)
        spare = lasts * sum(active) / length  # a rest of a token per window or less is served as well
        taken = [0 if not w else n if n <= w * lasts + spare else round(w * lasts) for n, w in zip(left, active)]
        found.append((max(1, -(-sum(taken) // (length + 1 - sum(n > 0 for n in taken)))), taken))
        left = [n - t for n, t in zip(left, taken)]
    return found


class Mixture:
    """Which tokens of each source lie in which window, from the sources' ``sizes``.

    The first ``own`` sources have a queue each, the others share one. ``targets`` has
    the target share of the first sources; the others share what is left of 1 in their natural proportion.
    """

    def __init__(self, sizes: np.ndarray, targets: list[float], own: int, length: int):
        self.own = own
        queues = [*sizes[:own].tolist(), int(sizes[own:].sum())]
        others = sum(queues[len(targets) :])
        rest = max(0.0, 1 - sum(targets)) / max(1, others)
        weights = [*targets, *(n * rest for n in queues[len(targets) :])] if targets else queues
        self.opens, self.starts, self.stretches = [0], [[0] * len(queues)], stretches(queues, weights, length)
        for windows, taken in self.stretches:
            self.opens.append(self.opens[-1] + windows)
            self.starts.append([a + b for a, b in zip(self.starts[-1], taken)])
        # level l has at i the tokens of all sources of the shared queue whose number is i modulo 2**l
        shared = sizes[own:]
        levels = [np.pad(shared, (0, (1 << max(0, len(shared) - 1).bit_length()) - len(shared)))]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(2, -1).sum(axis=0))
        self.levels = levels[::-1]
        self.queues_before = lru_cache(4096)(self._queues_before)

    def _queues_before(self, window: int) -> tuple[list[int], list[int]]:
        """Tokens that each queue has had before ``window``, and those that all queues ahead of it have had."""
        i = bisect_right(self.opens, window) - 1
        had = self.starts[i]
        if window > self.opens[i]:
            windows, taken = self.stretches[i]
            had = [a + served(window - self.opens[i], n, windows) for a, n in zip(had, taken)]
        return had, [0, *np.cumsum(had, dtype=np.int64).tolist()]

    def before(self, source: int, window: int) -> tuple[int, int]:
        """Tokens that ``source`` has had before ``window``, and those that all sources ahead of it have had."""
        queues, sums = self.queues_before(window)
        if source < self.own:
            return queues[source], sums[source]
        had, ahead, number = queues[self.own], sums[self.own], source - self.own
        for level, (both, halves) in enumerate(zip(self.levels, self.levels[1:])):
            node = number % (1 << level)
            first = had * int(halves[node]) // int(both[node])
            if number >> level & 1:
                had, ahead = had - first, ahead + first
            else:
                had = first
        return had, ahead

    def window_of(self, source: int, at: int, least: int = 0) -> int:
        """The window, from ``least`` on, with token ``at`` of ``source``."""
        return least - 1 + bisect_right(range(least, self.opens[-1] + 1), at, key=lambda w: self.before(source, w)[0])

    def place(self, source: int, first: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces (start, length, window, offset) of ``n`` tokens from position ``first`` of a source."""
        at, window = first, self.window_of(source, first)
        opens, ahead = self.before(source, window)
        while at < first + n:
            closes, ahead_then = self.before(source, window + 1)
            if closes > at:
                end = min(first + n, closes)
                yield at - first, end - at, window, ahead_then - ahead + at - opens
                at, window, opens, ahead = end, window + 1, closes, ahead_then
            else:  # over the windows without a token of a small source
                window = self.window_of(source, at, window + 1)
                opens, ahead = self.before(source, window)


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096,
    proportions: dict[str | None, float] | None = None,
) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of at most ``length`` tokens.

    Returns the pieces: doc_id, start (the document's ids before the piece),
    length, ids_crc32, doc_tokens, sequence_id, offset, source and ids. Every id lies
    in one piece, and each sequence holds every queue's share to within one token,
    which leaves less than one token of padding for each queue; sources that share a
    queue have theirs to within a few tokens. Shares are the natural ones, or ``proportions``
    by source, as long as each source lasts; sources not named there have what is left of 1
    in their natural proportion, or come last if nothing is. A null text is an
    empty one and gives the end id alone; a null source is a source; repeated
    rows are packed as often as they occur; an empty table gives no pieces.
    """
    named = proportions or {}
    if any(p <= 0 for p in named.values()) or sum(named.values()) > 1 + 1e-9 or len(named) >= length:
        raise ValueError("target proportions must be above 0, sum to 1 at most and be fewer than a sequence's tokens")
    tokens = written(tokenised(docs, tokenizer_path, end_id), "tokens")
    totals = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    target = F.coalesce(F.lit(None).cast("double"), *(F.when(F.col("source").eqNullSafe(F.lit(s)), float(p)) for s, p in named.items()))
    # one row for each source
    order = Window.orderBy(F.col("target").isNull(), F.desc("n"), "source")
    ranked = totals.groupBy("source").agg(F.sum("n").alias("n")).withColumn("target", target).select(
        F.col("source").alias("ranked_source"), "n", "target", (F.row_number().over(order) - 1).alias("rank")
    )
    sizes = ranked.orderBy("rank").select("n", "target").toArrow()
    targets = sizes["target"].drop_null().to_pylist()
    own = min(len(sizes), max(MAX_QUEUES - 1, len(targets)))
    shared = docs.sparkSession.sparkContext.broadcast((sizes["n"].to_numpy(), targets, own, length))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(
        F.col("part").alias("of_part"), F.col("source").alias("of_source"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"),
    ).join(ranked.select("ranked_source", "rank"), F.col("of_source").eqNullSafe(F.col("ranked_source")))
    rows = tokens.join(
        firsts, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source"))
    ).select("doc_id", "source", "rank", "n", (F.col("part_start") + F.col("source_start")).alias("first"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(*shared.value)
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                out, columns = [], [c.to_pylist() for c in some.columns]
                for doc_id, source, rank, n, first, ids in zip(*columns):
                    for start, size, window, offset in mixture.place(rank, first, n):
                        crc = zlib.crc32(ids[4 * start : 4 * (start + size)])
                        out.append((doc_id, start, size, crc, n, window, offset, source))
                if out:
                    *numbers, sources = zip(*out)
                    # the pieces follow each other as the ids do
                    ends = np.cumsum([0, *numbers[2]], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(columns[-1]), dtype="<i4"))
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c, pa.int64()) for c in numbers), pa.array(sources, pa.string()), ids],
                        names=[c.split()[0] for c in _PIECES.split(", ")],
                    )

    return rows.mapInArrow(cut, _PIECES)
