"""The user-history stream against a sort of the whole log, whatever the order, files, batches and restarts."""

from __future__ import annotations

import random

import pytest

from convspark.streaming import histories
from convspark.streaming.parts import add_part, read_parts
from convspark.streaming.requests import request_stream

LENGTHS = {"seq_a": 5, "seq_c": 8}
SCHEMA = "action_id long, user_id long, domain string, event_ts long, item_id long, side_id long"


def log() -> list[tuple]:
    """An invented log: one busy user, actions delivered again, some late, some without a time."""
    rnd = random.Random(8)
    rows = [
        (i, rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["seq_a", "seq_c", "Seq_A"]), rnd.choice([None, *range(40)]), rnd.randrange(9), rnd.choice([None, 4]))
        for i in range(400)
    ]
    rows += rnd.choices(rows, k=60)
    rnd.shuffle(rows)
    return rows


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for action_id, user, domain, ts, item, side in set(rows):
        if ts is not None:
            groups.setdefault((user, domain), []).append((ts, action_id, item, side or 0))
    out = {}
    for (user, domain), events in groups.items():
        kept = sorted(events, reverse=True)[: LENGTHS.get(domain, 256)]
        out[user, domain] = tuple([e[k] for e in kept] for k in (2, 3, 0))
    return out


@pytest.mark.parametrize("n_files", [1, 7])
def test_histories_equal_those_of_the_whole_log(spark, tmp_path, n_files):
    rows, folder = log(), tmp_path / "actions.parquet"

    def write(part: list[tuple], name: str) -> None:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(str(folder / name))

    def run() -> dict:
        stream = request_stream(spark, str(folder), bytes_per_batch=1)
        histories.histories_stream(stream, str(tmp_path / "sink"), str(tmp_path / "checkpoint"), LENGTHS, every=3)
        found = histories.current_histories(spark, str(tmp_path / "sink"), LENGTHS).collect()
        return {(r["user_id"], r["domain"]): (r["items"], r["sides"], r["times"]) for r in found}

    for i in range(n_files):
        write(rows[i::n_files][: 300 // n_files], f"early{i}")
    seen = [r for i in range(n_files) for r in rows[i::n_files][: 300 // n_files]]
    assert run() == expected(seen)
    assert run() == expected(seen)  # a restart without new actions
    write(rows, "all")  # every action once more, and the rest
    assert run() == expected(rows)


def test_a_part_that_is_written_again_replaces_the_first_one(spark, tmp_path):
    def merge(rows):
        return rows.groupBy("k").sum("n").withColumnRenamed("sum(n)", "n")

    sink = str(tmp_path / "sink")
    with pytest.raises(ValueError):
        read_parts(spark, sink, merge)
    for batch_id, n in [(0, 1), (1, 10), (1, 10), (2, 100), (3, 1000), (3, 1000)]:
        add_part(spark.createDataFrame([("x", n)], "k string, n long"), sink, batch_id, merge, every=2)
    assert [tuple(r) for r in read_parts(spark, sink, merge).collect()] == [("x", 1111)]
