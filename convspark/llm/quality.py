"""Text quality by compression against good and bad examples.

Zstandard dictionaries are built from texts labelled good and bad. A text that
compresses better with the good one resembles good text. The difference of its
two compressed sizes, relative to their sum, becomes a probability by logistic regression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import with_text_columns

# labelled texts of each class that dictionaries and calibration are fitted on, about; all of them are used whole
TRAINING_ROWS = 2000
_PIECE = 4096  # bytes that are compressed at a time, so that a long text is judged by the dictionaries to its end
_DICTIONARY = 112_640
_LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def probability(self, sizes: np.ndarray) -> np.ndarray:
        """From (bytes with the good dictionary, bytes with the bad one) per text."""
        return 1 / (1 + np.exp(-np.clip(_features(sizes) @ self.weights, -30, 30)))


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad = sizes.T
    difference = 50 * (bad - good) / (bad + good)
    length = np.log1p(good + bad)
    return np.stack([np.ones(len(sizes)), difference, length, difference * length], axis=1)


def _sizer(good: bytes, bad: bytes):
    """Compressed sizes of whole texts with either dictionary."""
    compressors = []
    for raw in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(raw)
        dictionary.precompute_compress(level=_LEVEL)
        compressors.append(zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False
        ))

    def sizes(texts: list[str | None]) -> np.ndarray:
        out = np.empty((len(texts), 2))
        for row, text in zip(out, texts):
            raw = (text or "").encode()
            pieces = [raw[i : i + _PIECE] for i in range(0, len(raw) or 1, _PIECE)]
            row[:] = [sum(len(c.compress(p)) for p in pieces) for c in compressors]
        return out

    return sizes


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, lightly regularised."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chances = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chances) - 0.1 * weights
        curve = (features * (chances * (1 - chances))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def _constant(good: int, bad: int) -> QualityModel:
    """A model that gives every text the share of good ones."""
    share = (good + 0.5) / (good + bad + 1)
    return QualityModel(b"", b"", np.array([np.log(share / (1 - share)), 0, 0, 0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit dictionaries and calibration on texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    About ``training_rows`` of either class are drawn by a hash of their ids: half for the dictionaries,
    half, in the classes' true proportion, for the calibration. The texts for the dictionaries come to the driver; the
    others are compressed where they are. Where either half lacks a class, every text gets the share of good ones
    among the labels, or a half without labels. Other columns of both tables are ignored.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    sizes = {0: 0, 1: 0} | {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    if not all(sizes.values()):
        return _constant(sizes[1], sizes[0])
    unit = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("quality") == 1, training_rows / sizes[1]).otherwise(training_rows / sizes[0])
    drawn = F.broadcast(marked.where(unit < share))  # about twice training_rows
    texts = docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id")
    half = F.pmod(F.hash("doc_id"), F.lit(2))
    examples: dict[int, list[bytes]] = {0: [], 1: []}
    for r in texts.where(half == 0).select("quality", "text").collect():
        raw = r["text"].encode()
        examples[r["quality"]] += [raw[i : i + _PIECE // 2] for i in range(0, len(raw), _PIECE // 2)]
    if not all(examples.values()):
        return _constant(sizes[1], sizes[0])
    size = min(_DICTIONARY, *(sum(map(len, p)) for p in examples.values()))
    good, bad = (_dictionary(examples[q], size) for q in (1, 0))
    sizer = partial(_sizer, good, bad)
    measured = with_text_columns(texts.where(half == 1).select("quality", "text"), "good int, bad int", lambda: _columns(sizer()))
    rest = np.array([tuple(r) for r in measured.select("quality", "good", "bad").collect()], dtype=float).reshape(-1, 3)
    marks = rest[:, 0]
    if len(np.unique(marks)) < 2:
        return _constant(sizes[1], sizes[0])
    weights = _logistic(_features(rest[:, 1:]), marks)
    weights[0] += np.log(sizes[1] / sizes[0]) - np.log(marks.sum() / (1 - marks).sum())
    return QualityModel(good, bad, weights)


def _columns(sizes: Callable[[list], np.ndarray]) -> Callable[[list], tuple[np.ndarray, ...]]:
    return lambda texts: tuple(np.ascontiguousarray(sizes(texts).T, dtype=np.int32))


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes; where there is too little to train one on, the pieces themselves."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, pieces)) // 8), pieces, level=_LEVEL).as_bytes()
    except (ValueError, zstandard.ZstdError):
        return b"".join(pieces)[-size:]


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with score (probability of good quality, 0 to 1) and predicted (1 from ``threshold`` on) for every whole text.

    A null text is scored as an empty one. Columns of these two names are replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        fitted = shared.value
        sizes = _sizer(fitted.good, fitted.bad)

        def score(texts: list[str | None]) -> tuple[list[float], list[int]]:
            chances = fitted.probability(sizes(texts))
            return chances.tolist(), (chances >= threshold).astype(np.int32)

        return score

    return with_text_columns(docs, "score double, predicted int", scorer)
