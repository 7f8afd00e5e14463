"""Language identification by unigram pieces, summed over all ways to segment a word.

Each language has a probability for every piece of a public vocabulary. A word's
probability is the sum over all its segmentations into pieces, by the forward
algorithm; a text's is the product over its words. The piece probabilities are
learned by expectation-maximisation, with the same sums.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import with_text_columns
from convspark.session import checkpointed

# rows per language that the pieces are learned from, about
TRAINING_ROWS = 500
EM_ROUNDS = 4
UNDETERMINED = "und"
_USUAL_LENGTH = 32  # words up to this length are summed together and remembered
_CACHED_WORDS = 300_000
_WORDS = re.compile(r"[^\W\d_]+")


def read_pieces(model_path: str) -> list[str]:
    """The vocabulary's pieces; the first stands for characters that it lacks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    return ["", *sorted(p for p in pieces if len(p) == 1 or p and not model.is_unknown(model.piece_to_id(p)))]


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    found = _WORDS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # signs such as ½ or ² aren't letters
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


class Lattice:
    """The pieces at every place of some words, and sums over the ways through them."""

    def __init__(self, index: dict[str, int], words: list[str]):
        marked, longest = ["▁" + w for w in words], max(map(len, index))
        self.sizes = np.array([len(w) for w in marked])
        self.width = int(self.sizes.max())
        pieces = np.full((len(words), self.width, min(longest, self.width)), -1, dtype=np.int32)
        for row, word in zip(pieces, marked):
            for i in range(len(word)):
                found = [index.get(word[i:j], -1) for j in range(i + 1, min(i + longest, len(word)) + 1)]
                if found[0] < 0:
                    found[0] = 0
                row[i, : len(found)] = found
        # from a place to a later one: which words have a piece there, and which piece
        self.steps = []
        for i in range(self.width):
            for n in range(pieces.shape[2]):
                rows = np.flatnonzero(pieces[:, i, n] >= 0)
                if len(rows):
                    self.steps.append((i, i + n + 1, rows, pieces[rows, i, n]))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Place x word x language: the sum over the segmentations of what lies before a place."""
        sums = np.zeros((self.width + 1, len(self.sizes), chances.shape[1]))
        sums[0] = 1
        for start, end, rows, own in self.steps:
            sums[end, rows] += sums[start, rows] * chances[own]
        return sums

    def word_chances(self, chances: np.ndarray) -> np.ndarray:
        return self.forward(chances)[self.sizes, np.arange(len(self.sizes))]

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Piece x language: how often each piece is used, over all segmentations; ``times`` is word x language."""
        ahead = self.forward(chances)
        behind, ends = np.zeros_like(ahead), (self.sizes, np.arange(len(self.sizes)))
        behind[ends] = times / ahead[ends]
        used = np.zeros_like(chances)
        for start, end, rows, own in reversed(self.steps):
            step = chances[own] * behind[end, rows]
            np.add.at(used, own, ahead[start, rows] * step)
            behind[start, rows] += step
        return used


def long_word_logs(index: dict[str, int], word: str, chances: np.ndarray) -> np.ndarray:
    """The log probability of a word of any length per language, over all its segmentations.

    Only the sums that a piece can reach back to are kept, scaled so that none gets too small for a float.
    """
    word, longest = "▁" + word, max(map(len, index))
    logs, sums = np.zeros(chances.shape[1]), [np.ones(chances.shape[1])]
    for end in range(1, len(word) + 1):
        total = sums[-1] * chances[index.get(word[end - 1], 0)]
        for n in range(2, len(sums) + 1):
            piece = index.get(word[end - n : end])
            if piece is not None:
                total += sums[-n] * chances[piece]
        sums = [*sums[1 - longest :], total] if longest > 1 else [total]
        if end % 8 == 0:
            logs += np.log(total)
            sums = [s / total for s in sums]
    return logs + np.log(sums[-1])


def _lattices(index: dict[str, int], words: list[str]) -> Iterator[tuple[list[int], Lattice]]:
    """Words of like length together."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for at in range(0, len(order), 2000):
        some = order[at : at + 2000]
        yield some, Lattice(index, [words[i] for i in some])


@dataclass
class LanguageModel:
    """Piece probabilities per language."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray

    def index(self) -> dict[str, int]:
        return {p: i for i, p in enumerate(self.pieces) if p}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for word in words_of(text.as_py()):
                counts.update((lang, word[i : i + _USUAL_LENGTH]) for i in range(0, len(word), _USUAL_LENGTH))
    if counts:
        langs, words = zip(*counts)
        yield pa.RecordBatch.from_arrays([pa.array(langs), pa.array(words), pa.array(counts.values())], names=["lang", "word", "n"])


def fit_language_model(docs: DataFrame, model_path: str, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn piece probabilities from rows of ``docs`` with a ``lang`` and a ``text``, about ``training_rows`` per language.

    The rows are chosen by a hash of their ids. Without any such row the model knows no language.
    Very long words are learned from in parts, but scored as a whole.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), read_pieces(model_path)
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    if not languages:
        return LanguageModel([], pieces, chances)
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, training_rows / n).otherwise(share)
    unit = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(unit < share).select("lang", "text")
    counted = sample.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = checkpointed(
        counted.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    )
    context = docs.sparkSession.sparkContext
    for _ in range(EM_ROUNDS):
        shared = context.broadcast(LanguageModel(languages, pieces, chances))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            index, used = model.index(), np.zeros_like(model.chances)
            for batch in batches:
                times = np.array([[dict(n).get(x, 0) for x in model.languages] for n in batch["n"].to_pylist()], dtype=float)
                for some, lattice in _lattices(index, batch["word"].to_pylist()):
                    used += lattice.expected(model.chances, times[some])
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])], names=["piece", "lang", "used"])

        # at most pieces x languages rows
        used = words.mapInArrow(expect, "piece long, lang long, used double").groupBy("piece", "lang").agg(F.sum("used").alias("used"))
        chances = np.full_like(chances, 0.1)
        for r in used.collect():
            chances[r["piece"], r["lang"]] += r["used"]
        chances /= chances.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


class _Scorer:
    """Log probabilities of texts per language, remembering those of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.pieces, self.known = model, model.index(), {}
        self.logs = np.empty((0, len(model.languages)))

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        split = [words_of(t) if t else [] for t in texts]
        if len(self.known) > _CACHED_WORDS:
            self.known, self.logs = {}, self.logs[:0]
        missing = set().union(*split).difference(self.known)
        new = [w for w in missing if len(w) <= _USUAL_LENGTH]
        long = {w: long_word_logs(self.pieces, w, self.model.chances) for w in missing.difference(new)}
        if new:
            logs = np.empty((len(new), len(self.model.languages)))
            for some, lattice in _lattices(self.pieces, new):
                logs[some] = np.log(lattice.word_chances(self.model.chances))
            self.known.update(zip(new, range(len(self.logs), len(self.logs) + len(new))))
            self.logs = np.concatenate([self.logs, logs])
        for words in split:
            own = [w for w in words if w not in long] if long else words
            logs = self.logs[np.fromiter(map(self.known.__getitem__, own), dtype=np.int64, count=len(own))].sum(axis=0)
            if len(own) < len(words):
                logs += sum(long[w] for w in words if w in long)
            yield logs if words else None


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (the language's probability, 0 to 1) for every whole text.

    A text that is null or has no letter is ``und`` with score 0, as are all under a model without languages.
    Columns of these two names are replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predictor():
        scorer, languages = _Scorer(shared.value), shared.value.languages

        def predict(texts: list[str | None]) -> tuple[list[str], list[float]]:
            found = []
            for logs in scorer(texts):
                if logs is None or not len(logs):
                    found.append((UNDETERMINED, 0.0))
                else:
                    best = int(logs.argmax())
                    found.append((languages[best], float(1 / np.exp(logs - logs[best]).sum())))
            return tuple(map(list, zip(*found)))

        return predict

    return with_text_columns(docs, "lang_pred string, score double", predictor)

