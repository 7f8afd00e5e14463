"""Time encodings of history events and samples.

All time arithmetic is anchored on the sample's ``timestamp`` (Unix seconds,
UTC). An event time of 0 (or null) means "no event".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400

# Upper edges of the age buckets, in seconds: 5 to 60 by 5; 120 to 600 by 60;
# 900 to 3600 by 300; 5400 to 21600 by 1800; 32400 to 86400 by 10800; then
# 2, 3, 4, 5, 6, 7, 13, 19, 25, 30, 50, 70, 90, 135, 180 and 365 days.
TIME_BUCKET_EDGES: tuple[int, ...] = tuple(
    list(range(5, 61, 5))
    + list(range(120, 601, 60))
    + list(range(900, 3601, 300))
    + list(range(5400, 21601, 1800))
    + list(range(32400, 86401, 10800))
    + [d * DAY for d in (2, 3, 4, 5, 6, 7, 13, 19, 25, 30, 50, 70, 90, 135, 180, 365)]
)
MAX_BUCKET = 63  # buckets run 1..63; 0 means no event


def event_age(ts: Column, t: Column) -> Column:
    """``max(timestamp - t, 0)``; future events get age 0, a null time counts as 0."""
    return F.greatest(ts - F.coalesce(t, F.lit(0).cast("long")), F.lit(0).cast("long"))


def event_ages(ts: Column, times: Column) -> Column:
    """Ages of every stored element; a null list gives an empty list."""
    arr = F.coalesce(times.cast("array<bigint>"), F.array().cast("array<bigint>"))
    return F.transform(arr, lambda t: event_age(ts, t))


def _edges_below(age: Column, lo: int, hi: int) -> Column:
    # number of edges strictly below ``age``, known to lie in [lo, hi]; a balanced tree of comparisons
    if lo == hi:
        return F.lit(min(lo, MAX_BUCKET - 1) + 1)
    mid = (lo + hi) // 2
    return F.when(age <= F.lit(TIME_BUCKET_EDGES[mid]), _edges_below(age, lo, mid)).otherwise(
        _edges_below(age, mid + 1, hi)
    )


def bucket_of_age(age: Column) -> Column:
    """Right-closed age bucket ``min(#edges < age, 62) + 1``, 1 to 63."""
    return _edges_below(age, 0, len(TIME_BUCKET_EDGES)).cast("int")


def time_bucket(ts: Column, t: Column) -> Column:
    """Bucket of one event time; 0 where the time is 0 or null."""
    return F.when(t.isNull() | (t == 0), F.lit(0)).otherwise(bucket_of_age(event_age(ts, t))).cast("int")


def time_buckets(ts: Column, times: Column) -> Column:
    """Buckets of every stored element; a null list gives an empty list."""
    arr = F.coalesce(times.cast("array<bigint>"), F.array().cast("array<bigint>"))
    return F.transform(arr, lambda t: time_bucket(ts, t))


def log_time_delta(ts: Column, t: Column) -> Column:
    """``ln(1 + age)`` as float; 0 where the time is 0 or null (and for age 0)."""
    return (
        F.when(t.isNull() | (t == 0), F.lit(0.0)).otherwise(F.log1p(event_age(ts, t).cast("double"))).cast("float")
    )


def log_time_deltas(ts: Column, times: Column) -> Column:
    arr = F.coalesce(times.cast("array<bigint>"), F.array().cast("array<bigint>"))
    return F.transform(arr, lambda t: log_time_delta(ts, t))


def hour_of_day(ts: Column) -> Column:
    """UTC hour, ``floor((ts mod 86400) / 3600)`` with a non-negative mod."""
    return (F.pmod(ts, F.lit(DAY)) / F.lit(3600)).cast("long").cast("int")


def day_of_week(ts: Column) -> Column:
    """``floor(ts / 86400) mod 7``; 0 is Thursday (1970-01-01), Monday is 4."""
    days = (ts - F.pmod(ts, F.lit(DAY))) / F.lit(DAY)
    return F.pmod(days.cast("long"), F.lit(7)).cast("int")
