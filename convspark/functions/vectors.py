"""Element-wise float vector arithmetic on ``array<float>`` / ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zeros(width: int, dtype: str = "float") -> Column:
    return F.array_repeat(F.lit(0.0).cast(dtype), width)


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def multiply(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x * y)


def scale(a: Column, s: Column) -> Column:
    return F.transform(a, lambda x: x * s)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def sum_vectors(vectors: Column, width: int) -> Column:
    """Element-wise sum of an array of vectors (double accumulator)."""
    return F.aggregate(vectors, zeros(width, "double"), lambda acc, v: F.zip_with(acc, v, lambda x, y: x + y))


def mean_vectors(vectors: Column, width: int, count: Column) -> Column:
    """Element-wise mean over ``count`` vectors, as float; zeros when count is 0."""
    total = sum_vectors(vectors, width)
    return F.when(count > 0, F.transform(total, lambda x: (x / count).cast("float"))).otherwise(zeros(width))


def to_float(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("float"))
