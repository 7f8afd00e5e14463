"""Categorical id cleaning, vocabulary clipping and fixed-width padding.

Zero is the universal sentinel: null, non-positive, padding and
out-of-vocabulary ids all become 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def zero() -> Column:
    """The id sentinel 0 as bigint."""
    return F.lit(0).cast("long")


def fzero() -> Column:
    return F.lit(0.0).cast("float")


def empty_long_array() -> Column:
    return F.array().cast("array<bigint>")


def clean_id(c: Column) -> Column:
    """64-bit id where null and values <= 0 become 0 (``greatest`` skips nulls)."""
    return F.greatest(c.cast("long"), zero())


def clean_id_list(c: Column) -> Column:
    """Each element cleaned as :func:`clean_id`; length and order kept; a null list stays null."""
    return F.transform(c.cast("array<bigint>"), lambda x: F.greatest(x, zero()))


def clip_id(c: Column, vocab: int | None) -> Column:
    """A cleaned id at or above ``vocab`` becomes 0; vocab <= 0 zeroes every id."""
    if vocab is None or vocab <= 0:
        return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(zero())
    return F.when(c >= F.lit(vocab), zero()).otherwise(c)


def clip_id_list(c: Column, vocab: int | None) -> Column:
    """Element-wise :func:`clip_id`; a null list stays null."""
    if vocab is None or vocab <= 0:
        return F.transform(c, lambda x: zero())
    return F.transform(c, lambda x: F.when(x >= F.lit(vocab), zero()).otherwise(x))


def count_at_or_above(c: Column, vocab: int | None, is_list: bool) -> Column:
    """Number of values >= vocab (0 when vocab <= 0 or unknown); nulls never count."""
    if vocab is None or vocab <= 0:
        return zero()
    if is_list:
        return F.coalesce(F.array_size(F.filter(c, lambda x: x >= F.lit(vocab))).cast("long"), zero())
    return F.when(c >= F.lit(vocab), F.lit(1)).otherwise(F.lit(0)).cast("long")


def pad_multi_hot(c: Column, dim: int) -> Column:
    """First ``dim`` ids, cleaned in place, right-padded with 0 to exactly ``dim``."""
    head = F.slice(F.concat(F.coalesce(c.cast("array<bigint>"), empty_long_array()), F.array_repeat(zero(), dim)), 1, dim)
    return F.transform(head, lambda x: F.greatest(x, zero()))


def multi_hot_length(c: Column, dim: int) -> Column:
    """``min(size, dim)``, counting zeros; 0 for a null list."""
    return F.least(F.coalesce(F.array_size(c), F.lit(0)), F.lit(dim)).cast("int")


def pad_dense(c: Column, dim: int) -> Column:
    """First ``dim`` floats unchanged (NaN and negatives kept, null elements 0.0), right-padded with 0.0."""
    arr = F.coalesce(c.cast("array<float>"), F.array().cast("array<float>"))
    head = F.slice(F.concat(arr, F.array_repeat(fzero(), dim)), 1, dim)
    return F.transform(head, lambda x: F.coalesce(x, fzero()))
