"""Runs of repeated words, and texts without them.

A run is a stretch of words that repeats with a period. Its repeated unit, begun at
the right place, is a Lyndon word: smaller than all its other rotations, under one of
two opposite orders of the words. So the longest Lyndon word from each place, under
both orders, gives the unit of every run. The first phase of Baier's suffix sorter
yields these words directly. It groups suffixes by their longest Lyndon prefix: the
greatest group is settled first, and lengthens the prefixes that end where its own
suffixes begin. The units are then extended to both sides as far as the words repeat.
Texts are first cut at words too rare to be in a run, so most prose costs little.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from convspark.llm.common import with_text_columns

LEAST_LENGTH = 6
LEAST_REPEATS = 4


def lyndon_lengths(letters: Sequence[Sequence[int]], n: int) -> np.ndarray:
    """The length of the longest Lyndon word from each of ``n`` places.

    ``letters`` holds the ascending places of each letter, smallest letter first. The end counts as smaller than all.
    """
    # Groups from 1 on, linked in ascending order. A suffix that changes its group stays in the old one's list.
    members = [[], *letters]
    size = [len(places) for places in members]
    below, above = list(range(-1, len(letters))), [*range(1, len(letters) + 1), 0]
    group = [0] * n
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    # places of unsettled suffixes, linked; the ends are -1 (the last entry) and n
    before, after = list(range(-1, n)), list(range(1, n + 2))
    lengths = [0] * n
    top = len(letters)
    while top:
        settled, under = members[top], below[top]
        above[under] = 0
        if size[top] < len(settled):
            settled = [i for i in settled if group[i] == top]
        members[top] = ()
        if len(settled) > 1:
            settled.sort()
            for i in settled:
                lengths[i] = after[i] - i
        elif settled:
            lengths[settled[0]] = after[settled[0]] - settled[0]
        followed = []
        for i in settled:
            a, b = before[i], after[i]
            after[a], before[b] = b, a
            if a >= 0:
                followed.append(a)
        # a suffix followed by more of these is greater
        split: dict[int, tuple[int, int, int]] = {}  # per group that is split now: its newest part, and for how many
        for a, times in _by_count(followed):
            old = group[a]
            part, of = split.get(old, (old, 0))
            if size[old] == 1 and part == old:
                continue  # the only one of its group
            if of != times:
                new, up = len(members), above[part]
                members.append([])
                size.append(0)
                below.append(part)
                above.append(up)
                above[part] = new
                if up:
                    below[up] = new
                split[old] = new, times
                part = new
            members[part].append(a)
            size[part] += 1
            size[old] -= 1
            group[a] = part
        top = under
        while above[top]:
            top = above[top]
    return np.array(lengths, dtype=np.int64)


def _by_count(places: list[int]) -> Sequence[tuple[int, int]]:
    if len(places) < 2:
        return [(a, 1) for a in places]
    return sorted(Counter(places).items(), key=lambda found: found[1])



def _common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common prefix of two arrays of equal length."""
    at, step = 0, 16
    while at < len(a):
        differ = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return len(a)


def _stretches(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Starts and words of the stretches that can hold runs, their words numbered from 0.

    Every word of a run occurs in it as often as its unit, so no run holds a word that a stretch has less often.
    """
    waiting = [(0, words)]
    while waiting:
        start, part = waiting.pop()
        if len(part) < LEAST_LENGTH:
            continue
        _, numbers, times = np.unique(part, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(times[numbers] < LEAST_REPEATS)
        if len(rare):
            edges = np.concatenate(([-1], rare, [len(part)]))
            long = np.flatnonzero(np.diff(edges) > LEAST_LENGTH)
            waiting += [(start + a + 1, part[a + 1 : b]) for a, b in zip(edges[long].tolist(), edges[long + 1].tolist())]
        else:
            yield start, numbers


def find_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``words``, by start, then period.

    A run is a longest stretch that repeats with its smallest period, at least four
    times, over at least six words.
    """
    seen: dict[object, int] = {}
    numbers = np.array([seen.setdefault(word, len(seen)) for word in words], dtype=np.int64)
    found = [(at + start, length, period) for at, letters in _stretches(numbers) for start, length, period in _runs(letters)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _runs(letters: np.ndarray) -> set[tuple[int, int, int]]:
    n, found = len(letters), set()
    ordered = np.argsort(letters, kind="stable")
    alphabet = [places.tolist() for places in np.split(ordered, np.flatnonzero(np.diff(letters[ordered])) + 1)]
    for order in (alphabet, alphabet[::-1]):
        units = np.append(lyndon_lengths(order, n), 0)
        # where a run repeats often enough, its unit is found at all places but one
        repeated = np.arange(n)
        for _ in range(LEAST_REPEATS - 2):
            later = np.minimum(repeated + units[:-1], n)
            repeated = np.where(units[later] == units[:-1], later, n)
        known: dict[int, int] = {}  # per period, the end of the last run
        for i in np.flatnonzero(repeated < n).tolist():
            period = int(units[i])
            if known.get(period, 0) >= i + period:
                continue
            end = i + period + _common(letters[i : n - period], letters[i + period :])
            start = i - _common(letters[:i][::-1], letters[period : i + period][::-1])
            known[period] = end
            if end - start >= max(LEAST_LENGTH, LEAST_REPEATS * period):
                found.add((start, end - start, period))
    return found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the runs of repeated words in its ``text``, and the text without their repeats.

    Words lie between ASCII white space. Adds ``runs`` (start and length in words, and period) and ``collapsed``:
    all words but those that some run holds after its first period, with single spaces between them. A null
    or empty text has no runs and collapses to an empty one. Other columns stay, but for those with
    the two names, which are replaced; repeated rows stay too, and an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        every, collapsed = [], []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words)
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            every.append(runs)
            collapsed.append(b" ".join(words).decode())
        return pa.array(every, kind), pa.array(collapsed, pa.string())

    return with_text_columns(
        docs, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", lambda: collapse
    )
