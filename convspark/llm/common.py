"""Helpers shared by the text operators: word hashes, stable folds and written intermediate tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from convspark.session import work_path

# ASCII white space: tab to carriage return, and the space
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SEGMENT = 1 << 20
_TABLE_BITS = 25, 28  # the logarithms of the smallest and the largest bit table's size
_BASE = 0x9E3779B97F4A7C15 | 5
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, min(2 * len(_powers), _SEGMENT), 1 << 16)
        back = pow(_BASE, -1, 1 << 64)
        steps = np.full(size, _BASE, dtype=np.uint64), np.full(size, back, dtype=np.uint64)
        steps[0][0] = steps[1][0] = 1
        _powers, _inverses = (np.multiply.accumulate(s) for s in steps)
    return _powers[:n], _inverses[:n]


def _segments(raw: bytes) -> Iterator[bytes]:
    """Stretches of about a megabyte that end at white space, so that long texts need no long tables."""
    at = 0
    while len(raw) - at > _SEGMENT:
        cut = max(raw.rfind(c, at, at + _SEGMENT) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if cut <= at:
            break
        yield raw[at:cut]
        at = cut
    yield raw[at:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash per word of UTF-8 ``text``, A to Z read as lower case; words lie between ASCII white space."""
    found = []
    for part in _segments((text or b"").lower()):
        raw = np.frombuffer(part + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            powers, inverses = _power_tables(len(raw))
            sums = np.cumsum(_LETTERS[raw] * powers, dtype=np.uint64)
            before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
            found.append(mix((sums[ends - 1] - before) * inverses[starts]))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a row, from its id alone; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def with_text_columns(docs: DataFrame, columns: str, make: Callable[[], Callable[[list], tuple[list, ...]]]) -> DataFrame:
    """``docs`` with ``columns`` (a schema) made from its ``text``; columns of these names are replaced.

    ``make`` is called once in a task and returns the function from texts to one list per column.
    """
    added = StructType.fromDDL(columns)
    kept = docs.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = function(some["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, *map(pa.array, found)], names=[*some.schema.names, *added.names]
                )

    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared work folder, and read from there.

    Each call has a folder of its own, so later uses and retries after a lost
    executor read the same rows.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def may_be_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for every id in the single column of ``ids`` and for few others, by a bit table of 4 to 32 MB.

    It keeps long rows with other ids from being shuffled. The table has 16 bits for each id up to 16 million ids;
    as it fills up beyond, more other ids pass. Some always do, so a join or grouping must follow.
    """
    size = min(max(math.ceil(math.log2(max(16 * ids.count(), 1))), _TABLE_BITS[0]), _TABLE_BITS[1])

    def place(of: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(of), 64 - size)

    at = place(ids.columns[0])
    words = ids.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (size - 6), dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = ids.sparkSession.sparkContext.broadcast(table)

    def test(places: pd.Series) -> pd.Series:
        at = places.to_numpy().astype(np.uint64)
        return pd.Series(shared.value[at >> np.uint64(6)] >> (at % np.uint64(64)) & np.uint64(1) == 1)

    found = F.pandas_udf(test, "boolean")
    return lambda of: found(place(of))
