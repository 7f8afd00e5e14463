"""History list cutting, padding, stacking and masks.

A domain's lists are parallel: one optional time list plus side features.
Each list is cut by its own length. ``head`` keeps the first L events in
stored order (newest-first storage); ``tail`` keeps the last L (oldest-first
storage). Output is always right-padded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convspark.functions.ids import empty_long_array, zero

POLICIES = ("head", "tail")


def cut(c: Column, max_len: int, policy: str) -> Column:
    """The kept part of a list: first or last ``min(size, L)`` elements, unpadded; null stays null."""
    if policy == "head":
        return F.slice(c, 1, max_len)
    if policy == "tail":
        # slice with a negative start is empty for short lists, so start from a positive index
        return F.slice(c, F.greatest(F.array_size(c) - F.lit(max_len), F.lit(0)) + F.lit(1), F.lit(max_len))
    raise ValueError(f"truncation policy must be one of {POLICIES}, not {policy!r}")


def pad_right(c: Column, length: int) -> Column:
    """Right-pad with 0 to exactly ``length``; null elements and a null list give zeros."""
    arr = F.coalesce(c.cast("array<bigint>"), empty_long_array())
    padded = F.slice(F.concat(arr, F.array_repeat(zero(), length)), 1, length)
    return F.transform(padded, lambda x: F.coalesce(x, zero()))


def truncate_sequence(c: Column, max_len: int, policy: str) -> Column:
    """Cut to ``L`` from the head or the tail, then right-pad with zeros to ``L``."""
    return pad_right(cut(c, max_len, policy), max_len)


def kept_length(c: Column, max_len: int) -> Column:
    """Length of a list after cutting: ``min(size, L)``; a null list counts as empty."""
    return F.least(F.coalesce(F.array_size(c), F.lit(0)), F.lit(max_len))


def domain_length(side_lists: list[Column], max_len: int) -> Column:
    """Domain history length: the longest kept side list, at most L (zero ids count)."""
    if not side_lists:
        return F.lit(0)
    sizes = [kept_length(c, max_len) for c in side_lists]
    longest = sizes[0] if len(sizes) == 1 else F.greatest(*sizes)
    return longest.cast("int")


def padding_mask(length: Column, max_len: int) -> Column:
    """Boolean list of ``L`` entries: position i is padding exactly when i >= length."""
    return F.transform(F.array_repeat(F.lit(0), max_len), lambda _, i: i >= length)


def recent_positions(c: Column, k: int, policy: str) -> Column:
    """0-based stored positions of the latest ``min(size, k)`` events, ascending.

    The recent end is the start of the list for ``head`` (newest first) and the
    end for ``tail`` (oldest first). A null list gives an empty list.
    """
    n = F.coalesce(F.array_size(c), F.lit(0))
    m = F.least(n, F.lit(k))
    start = F.lit(0) if policy == "head" else n - m
    return F.transform(F.array_repeat(F.lit(0), m), lambda _, i: (start + i).cast("int"))


def gather(c: Column, positions: Column) -> Column:
    """Elements of ``c`` at 0-based positions; null elements give 0."""
    return F.transform(positions, lambda p: F.coalesce(F.get(c, p), zero()))
