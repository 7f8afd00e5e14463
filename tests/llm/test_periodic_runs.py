"""Runs of repeated words against a search over all periods, on invented words."""

from __future__ import annotations

import random

import numpy as np

from convspark.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch whose words equal those one period later, unless a smaller period explains it."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_reach_the_next_smaller_suffix():
    rnd = random.Random(4)
    for _ in range(2000):
        text = rnd.choices(range(rnd.choice([1, 2, 3])), k=rnd.randrange(1, 9)) * rnd.randrange(1, 4)
        n, letters = len(text), sorted(set(text))
        places = [[i for i, c in enumerate(text) if c == letter] for letter in letters]
        want = [next((j for j in range(i + 1, n) if text[j:] < text[i:]), n) - i for i in range(n)]
        assert lyndon_lengths(places, n).tolist() == want


def test_runs_match_a_search_over_all_periods():
    rnd = random.Random(5)
    some = 0
    for _ in range(3000):
        words = []
        for _ in range(rnd.randrange(5)):
            unit = rnd.choices("abc", k=rnd.randrange(1, 6))
            words += unit * rnd.randrange(1, 7) + unit[: rnd.randrange(len(unit))]
        assert find_runs(words) == all_runs(words)
        some += bool(find_runs(words))
    assert some > 500


def test_texts_lose_repeats_and_keep_the_first_period(spark):
    long = "stone river " * 60_000
    rows = [(1, "go " + "a b " * 5 + "end", "x"), (2, None, "x"), (3, "", "x"), (4, " \n ", "x"), (5, "one  two\nthree", "x"), (6, long, "x"), (6, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == 7 and collapse_runs(docs.limit(0)).count() == 0
    assert found[1]["collapsed"] == "go a b end" and [tuple(r) for r in found[1]["runs"]] == [(1, 10, 2)]
    assert [found[i]["collapsed"] for i in (2, 3, 4, 5)] == ["", "", "", "one two three"]
    assert found[6]["collapsed"] == "stone river" and [tuple(r) for r in found[6]["runs"]] == [(0, 120_000, 2)]


def test_a_large_alphabet_has_no_runs():
    words = np.random.default_rng(1).permutation(5000).tolist()
    assert find_runs(words) == [] and find_runs([]) == []
