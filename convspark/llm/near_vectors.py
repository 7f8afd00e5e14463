"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and takes every vector that lies within a cap around it.
The directions are a random product code: the space is turned at random and cut into blocks, each with a small
codebook of random unit vectors, and a direction is one of each. A vector's filters are decoded as a
list: only partial choices that can still reach the cap are extended. Vectors as
similar as the threshold share several filters, others few or none. The more vectors there are, the
narrower the caps and the more directions: up to some millions of vectors of a label, a filter takes about as
many at any size, and each vector meets about as many others. Vectors that share a
filter are compared, which gives the components. Links lie within components, so these are
compared once more, each as a whole, to count every vector's links. Equal vectors are compared as one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import written
from convspark.llm.components import components

CODEBOOKS = 2
TABLES = 8  # independent codes
SLICE = 1000  # vectors of a filter that are compared at a time
LEAST_CODES = 32
LEAST_CAP, MOST_CAP = 2.5, 3.7  # with narrower caps, vectors just at the threshold would share too few
LOAD = 500  # vectors of a label that a filter takes, about, once there are enough of them

_NONE = np.iinfo(np.int64).max
_FOUND = "vec_id long, links long, least long"


def _unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def _beyond(x: float) -> float:
    """The chance that a standard normal number exceeds ``x``."""
    return math.erfc(x / math.sqrt(2)) / 2


def _both_beyond(cap: float, cosine: float) -> float:
    """The chance that a random direction takes both of two vectors with this cosine."""
    xs = np.linspace(cap, cap + 8, 400)
    rest = math.sqrt(1 - cosine**2)
    heights = [math.exp(-x * x / 2) / math.sqrt(2 * math.pi) * _beyond((cap - cosine * x) / rest) for x in xs]
    return sum(heights) * (xs[1] - xs[0])


@dataclass(frozen=True)
class Caps:
    """How wide caps are, in standard deviations of a random direction's product with a vector, and the codes of a codebook."""

    cap: float = LEAST_CAP
    codes: int = LEAST_CODES

    @classmethod
    def for_vectors(cls, n: int, threshold: float) -> "Caps":
        """Caps that take ``LOAD`` of ``n`` vectors, and so many of them that two similar vectors share as many as in a small table."""
        cap = LEAST_CAP
        while n * _beyond(cap) > LOAD and cap < MOST_CAP:
            cap += 0.05
        cosine = min(threshold, 0.999)
        codes = LEAST_CODES * (_both_beyond(LEAST_CAP, cosine) / _both_beyond(cap, cosine)) ** (1 / CODEBOOKS)
        return cls(cap, math.ceil(codes))


class ProductCode:
    """Filter directions for vectors of one width."""

    def __init__(self, width: int, table: int, caps: Caps = Caps()):
        random = np.random.default_rng([width, table])
        self.caps = caps
        self.turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        self.blocks = np.array_split(np.arange(width), min(CODEBOOKS, width))
        self.books = [_unit_rows(random.normal(size=(caps.codes, len(b)))) * np.sqrt(len(b)) for b in self.blocks]

    def decode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, filter) whose direction is within the cap."""
        turned = units @ self.turn
        scores = [turned[:, b] @ book.T for b, book in zip(self.blocks, self.books)]
        hope = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
        rows, filters, sums = np.arange(len(units)), np.zeros(len(units), dtype=np.int64), np.zeros(len(units))
        for i, score in enumerate(scores):
            reach = sums[:, None] + score[rows]
            rest = hope[i + 1][rows] if i + 1 < len(scores) else 0
            at, code = np.nonzero(reach + np.reshape(rest, (-1, 1)) >= self.caps.cap)
            rows, filters, sums = rows[at], filters[at] * self.caps.codes + code, reach[at, code]
        return rows, filters


def filters_of(units: np.ndarray, caps: Caps = Caps()) -> list[np.ndarray]:
    """The filters of each unit vector, over all tables; vectors of fewer than 8 numbers all have the same one."""
    n, width = units.shape
    if width < 8:
        return [np.zeros(1, dtype=np.int64)] * n
    found = []
    for table in range(TABLES):
        rows, filters = ProductCode(width, table, caps).decode(units)
        found.append((rows, filters + 1 + table * caps.codes**CODEBOOKS))
    rows, filters = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(rows, kind="stable")
    return np.split(filters[order], np.cumsum(np.bincount(rows, minlength=n))[:-1])


def _vectors(column: pa.Array) -> np.ndarray:
    return _unit_rows(np.stack([np.asarray(v.values, dtype=np.float64) for v in column]))


def _decode(caps: Caps) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch["embedding"]])
            for width in np.unique(widths):
                some = batch.take(pa.array(np.flatnonzero(widths == width)))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(filters_of(_vectors(some["embedding"]), caps), pa.list_(pa.int64()))],
                    names=[*some.schema.names, "filters"],
                )

    return run


def _components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches in a small graph."""
    least = ids
    while True:
        new = np.minimum(least, np.where(linked, least, _NONE).min(axis=1, initial=_NONE))
        if (new == least).all():
            return least
        least = new


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, slices = table["vec_id"].to_numpy(), table["slice"].to_numpy()
        units = _vectors(table["embedding"].combine_chunks())
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if table["left"][0] != table["right"][0]:
            linked &= slices[:, None] != slices[None, :]
        met = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(met, met)], ids[met], table["copies"].to_numpy()[met]
        return pa.table({"vec_id": ids, "links": linked @ copies, "least": _components(linked, ids)})

    return run


def _compared(vectors: DataFrame, group: list[str], threshold: float) -> DataFrame:
    """Links of each vector within its groups, and the smallest id that it reaches in them.

    Groups of more than ``SLICE`` vectors are compared slice against slice, in tasks of their own.
    """
    crowded = vectors.groupBy(*group).agg(F.ceil(F.count("*") / SLICE).alias("slices")).where("slices > 1")
    return (
        vectors.join(crowded, group, "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        .select(
            *group, F.least("slice", "other").alias("left"), F.greatest("slice", "other").alias("right"),
            "vec_id", "embedding", "copies", "slice",
        )
        .groupBy(*group, "left", "right").applyInArrow(_compare(threshold), _FOUND)
    )


def find_near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) of the same label by cosine similarity.

    Returns every row's vec_id, n_links (other vectors with a cosine of at least ``threshold``), component_id
    (the smallest id it reaches over links) and kept (whether it has that id). Vectors that are null, empty or
    zero or hold null or non-finite numbers link with nothing, nor do those with a null label, a null id or another
    width. Rows with the same id are one vector, which doesn't link to itself. An empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    # of different vectors with the same id, the smallest counts
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    classes = written(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vector-classes"
    )
    one_each = classes.withColumnRenamed("class", "vec_id")
    largest = one_each.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in one_each.schema)
    caught = one_each.mapInArrow(_decode(Caps.for_vectors(largest, threshold)), f"{schema}, filters array<long>").select(
        "label", F.size("embedding").alias("width"), F.explode("filters").alias("filter"), "vec_id", "embedding", "copies"
    )
    roots = components(_compared(caught, ["label", "width", "filter"], threshold).select("vec_id", "least"))
    roots = roots.withColumnRenamed("node", "vec_id")
    members = roots.union(roots.select("root", "root").distinct())
    counts = _compared(one_each.join(members, "vec_id"), ["root"], threshold).groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = one_each.select(F.col("vec_id").alias("class"), "label", "embedding", "copies").join(
        counts.withColumnRenamed("vec_id", "class"), "class", "left"
    ).join(roots.withColumnRenamed("vec_id", "class"), "class", "left").select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "class").alias("root"),
    )
    linked = written(usable.join(found, ["label", "embedding"]).select("vec_id", "n_links", "root"), "linked-vectors")
    component = F.coalesce("root", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id").isNull() | (F.col("vec_id") == component)).alias("kept"),
    )
