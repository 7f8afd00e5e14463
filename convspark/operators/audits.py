"""Pre-training audits of sample tables. Every audit is an aggregate that
returns a small table (a ``passed`` column where there is a verdict); raising
is left to the caller.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from convspark.functions import sequences
from convspark.manifest import DEFAULT_MAX_LENS, Manifest
from convspark.operators.splits import BlockSplit
from convspark.session import checkpointed


class AuditError(ValueError):
    """Raised when an audit cannot run (for example on an empty table)."""


def _unpivot(agg_row: DataFrame, entries: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one aggregate row into one row per entry: ``(key, *values)``."""
    structs = [F.struct(F.lit(key).alias(names[0]), *[v.alias(n) for v, n in zip(vals, names[1:])]) for key, vals in entries]
    return agg_row.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")


def label_distribution(rows: DataFrame) -> DataFrame:
    """Rows per ``label_type`` (null is a group), plus a total row with ``is_total``."""
    per = rows.groupBy("label_type").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("label_type").cast("int").alias("label_type"), F.lit(False).alias("is_total"), "n"
    )
    total = rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(None).cast("int").alias("label_type"), F.lit(True).alias("is_total"), "n"
    )
    return per.unionByName(total)


def label_rate(rows: DataFrame) -> DataFrame:
    """``n_seen``, ``n_pos`` (label_type = 2) and ``pos_rate`` over all rows, duplicates counted."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_seen"), F.count_if(F.col("label_type").eqNullSafe(F.lit(2))).alias("n_pos")
    ).withColumn("pos_rate", F.try_divide(F.col("n_pos").cast("double"), F.col("n_seen").cast("double")))


def label_rate_check(rows: DataFrame, min_rate: float = 0.001, max_rate: float = 0.10) -> DataFrame:
    """Whether the conversion rate lies in ``[min_rate, max_rate]``; no rows is an error."""
    out = label_rate(rows).withColumn(
        "passed", F.col("pos_rate").between(F.lit(min_rate), F.lit(max_rate))
    )
    first = out.first()
    if first is None or first["n_seen"] == 0:
        raise AuditError("label rate check on an empty table")
    return out.select("n_seen", "n_pos", "pos_rate", "passed")


def _positive_times(times: Column) -> Column:
    return F.filter(times, lambda t: t > 0)


def truncation_votes(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Per domain, rows with two or more positive times vote ascending (last >= first) or descending."""
    entries, aggs = [], []
    for d in manifest.domains():
        if d.time is None:
            entries.append((d.name, [F.lit(0).cast("long"), F.lit(0).cast("long")]))
            continue
        pos = _positive_times(F.col(d.time_column))
        n = F.array_size(pos)
        first, last = F.get(pos, 0), F.get(pos, n - 1)
        asc = F.count_if((n >= 2) & (last >= first)).alias(f"{d.name}_asc")
        desc = F.count_if((n >= 2) & (last < first)).alias(f"{d.name}_desc")
        aggs += [asc, desc]
        entries.append((d.name, [F.col(f"{d.name}_asc"), F.col(f"{d.name}_desc")]))
    agg = rows.agg(*aggs) if aggs else rows.sparkSession.range(1)
    votes = _unpivot(agg, entries, ["domain", "n_asc", "n_desc"])
    return votes.withColumn(
        "policy", F.when(F.col("n_asc") >= F.col("n_desc"), F.lit("tail")).otherwise(F.lit("head"))
    )


def infer_truncation_policy(rows: DataFrame, manifest: Manifest) -> dict[str, str]:
    """Per domain ``'tail'`` (oldest first, keep the end) or ``'head'`` (newest first)."""
    return {r["domain"]: r["policy"] for r in truncation_votes(rows, manifest).collect()}


def sequence_order_report(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Per domain: histories decreasing, increasing or flat by first versus last time."""
    entries, aggs = [], []
    for d in manifest.domains():
        if d.time is None:
            continue
        t = F.col(d.time_column)
        first, last = F.get(t, 0), F.get(t, F.array_size(t) - 1)
        ok = (F.array_size(t) >= 2) & first.isNotNull() & last.isNotNull()
        aggs += [
            F.count_if(ok & (first > last)).alias(f"{d.name}_dec"),
            F.count_if(ok & (first < last)).alias(f"{d.name}_inc"),
            F.count_if(ok & (first == last)).alias(f"{d.name}_flat"),
        ]
        entries.append((d.name, [F.col(f"{d.name}_dec"), F.col(f"{d.name}_inc"), F.col(f"{d.name}_flat")]))
    report = _unpivot(rows.agg(*aggs), entries, ["domain", "n_decreasing", "n_increasing", "n_flat"])
    return report.withColumn(
        "verdict",
        F.when(F.col("n_decreasing") > F.col("n_increasing"), F.lit("descending"))
        .when(F.col("n_increasing") > F.col("n_decreasing"), F.lit("ascending"))
        .otherwise(F.lit("mixed")),
    )


def oob_stats(
    rows: DataFrame,
    manifest: Manifest,
    policies: Mapping[str, str],
    max_lens: Mapping[str, int] | None = None,
) -> DataFrame:
    """Per feature: count, min and max of kept ids at or above the vocabulary.

    Kept means after truncation: scalars, the first ``dim`` ids of int lists,
    history lists cut to their domain length. Clean features give no row.
    """
    max_lens = dict(DEFAULT_MAX_LENS if max_lens is None else max_lens)
    kept: list[tuple[str, Column, int, bool]] = []
    for f in manifest.int_features():
        if not f.vocab or f.vocab <= 0:
            continue
        c = F.col(f.column)
        if isinstance(rows.schema[f.column].dataType, ArrayType):
            kept.append((f.column, F.slice(c, 1, f.dim or 1), f.vocab, True))
        else:
            kept.append((f.column, c, f.vocab, False))
    for d in manifest.domains():
        for f in d.sides:
            if not f.vocab or f.vocab <= 0:
                continue
            kept.append((f.column, sequences.cut(F.col(f.column), max_lens[d.name], policies[d.name]), f.vocab, True))
    aggs, entries = [], []
    for i, (name, c, vocab, is_list) in enumerate(kept):
        v = F.lit(vocab)
        if is_list:
            bad = F.filter(c, lambda x: x >= v)
            aggs += [
                F.sum(F.coalesce(F.array_size(bad), F.lit(0))).cast("long").alias(f"n{i}"),
                F.min(F.array_min(bad)).alias(f"lo{i}"),
                F.max(F.array_max(bad)).alias(f"hi{i}"),
            ]
        else:
            aggs += [
                F.count_if(c >= v).cast("long").alias(f"n{i}"),
                F.min(F.when(c >= v, c)).alias(f"lo{i}"),
                F.max(F.when(c >= v, c)).alias(f"hi{i}"),
            ]
        entries.append((name, [F.col(f"n{i}"), F.col(f"lo{i}").cast("long"), F.col(f"hi{i}").cast("long")]))
    stats = _unpivot(rows.agg(*aggs), entries, ["column", "n_oob", "min_oob", "max_oob"])
    return stats.filter(F.col("n_oob") > 0)


def oob_drift_check(
    train_stats: DataFrame,
    train_rows: int,
    eval_stats: DataFrame,
    eval_rows: int,
    threshold_abs: float = 0.01,
    threshold_ratio: float = 2.0,
) -> DataFrame:
    """Per feature in the eval stats: rates against each side's own row count, and two flags."""
    t = train_stats.select("column", (F.col("n_oob") / F.lit(max(1, train_rows))).alias("train_rate"))
    e = eval_stats.select("column", (F.col("n_oob") / F.lit(max(1, eval_rows))).alias("eval_rate"))
    out = e.join(F.broadcast(t), "column", "left").withColumn("train_rate", F.coalesce("train_rate", F.lit(0.0)))
    return out.select(
        "column",
        "train_rate",
        "eval_rate",
        (F.col("eval_rate") > F.lit(threshold_abs)).alias("abs_fail"),
        ((F.col("train_rate") > 0) & (F.col("eval_rate") > F.lit(threshold_ratio) * F.col("train_rate"))).alias(
            "ratio_fail"
        ),
    )


def id_shift(train: DataFrame, score: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far the ids in each column of ``score`` differ from those in ``train``, over whole lists and without clipping.

    Returns per column the numbers of ids above 0 (``n_train``, ``n_score``), ``unseen_rate``, the share of scoring ids that never occur
    in the column's training rows, and ``shift``, half the summed differences of the ids' shares: 0 for equal
    distributions, 1 for disjoint ones. A share of nothing is null. Ids are counted per column first, so a frequent one is a single row.
    """

    def ids_of(rows: DataFrame, column: str) -> Column:
        ids = F.col(column) if isinstance(rows.schema[column].dataType, ArrayType) else F.array(column)
        return F.transform(F.filter(ids, lambda v: v > 0), lambda v: F.struct(F.lit(column).alias("column"), v.cast("long").alias("id")))

    def counted(rows: DataFrame, side: str) -> DataFrame:
        ids = [ids_of(rows, c) for c in columns]
        none = F.array().cast("array<struct<column: string, id: bigint>>")
        each = rows.select(F.explode(F.concat(*(F.coalesce(i, none) for i in ids))).alias("e")).select("e.*")
        other = F.lit(0).cast("long")
        n = F.count("*")
        n_train, n_score = (n, other) if side == "train" else (other, n)
        return each.groupBy("column", "id").agg(n_train.alias("n_train"), n_score.alias("n_score"))

    per_id = counted(train, "train").unionByName(counted(score, "score")).groupBy("column", "id").agg(
        F.sum("n_train").alias("train"), F.sum("n_score").alias("score")
    )
    per_id = checkpointed(per_id)
    totals = per_id.groupBy("column").agg(
        F.sum("train").alias("n_train"), F.sum("score").alias("n_score"),
        F.sum(F.when(F.col("train") == 0, F.col("score"))).alias("unseen"),
    )
    # one row per column
    apart = F.abs(F.col("train") / F.greatest("n_train", F.lit(1)) - F.col("score") / F.greatest("n_score", F.lit(1)))
    shift = per_id.join(F.broadcast(totals), "column").groupBy("column").agg((F.sum(apart) / 2).alias("shift"))
    listed = train.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return listed.join(totals, "column", "left").join(shift, "column", "left").fillna(0, ["n_train", "n_score", "unseen"]).select(
        "column", "n_train", "n_score",
        F.when(F.col("n_score") > 0, F.col("unseen") / F.col("n_score")).alias("unseen_rate"),
        F.when((F.col("n_train") > 0) & (F.col("n_score") > 0), F.col("shift")).alias("shift"),
    )


def time_split_check(split: BlockSplit) -> DataFrame:
    """Whether the newest train row is no newer than the oldest validation row."""
    b = split.blocks
    out = b.agg(
        F.max(F.when(F.col("split") == "train", F.col("max_ts"))).alias("max_train_ts"),
        F.min(F.when(F.col("split") == "valid", F.col("min_ts"))).alias("min_valid_ts"),
        F.count_if(F.col("split") == "train").cast("long").alias("n_train_blocks"),
        F.count_if(F.col("split") == "valid").cast("long").alias("n_valid_blocks"),
    ).withColumn("passed", F.col("max_train_ts") <= F.col("min_valid_ts"))
    first = out.first()
    if first is None or first["n_train_blocks"] == 0:
        raise AuditError("time split check without a train block")
    return out


def history_leak_probe(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Per domain: rows examined, non-null time values, and values at or after the row's timestamp."""
    ts = F.col("timestamp")
    aggs, entries = [F.count(F.lit(1)).alias("n_rows")], []
    for d in manifest.domains():
        if d.time is None:
            continue
        t = F.col(d.time_column)
        n_events = F.coalesce(F.array_size(F.filter(t, lambda x: x.isNotNull())), F.lit(0))
        n_leaks = F.coalesce(F.array_size(F.filter(t, lambda x: x >= ts)), F.lit(0))
        aggs += [F.sum(n_events).cast("long").alias(f"{d.name}_ev"), F.sum(n_leaks).cast("long").alias(f"{d.name}_lk")]
        entries.append((d.name, [F.col("n_rows"), F.coalesce(F.col(f"{d.name}_ev"), F.lit(0).cast("long")),
                                 F.coalesce(F.col(f"{d.name}_lk"), F.lit(0).cast("long"))]))
    return _unpivot(rows.agg(*aggs), entries, ["domain", "n_rows", "n_events", "n_leaks"])


NUMERIC_ID = "^-*[0-9]+$"


def _numeric(text: Column) -> Column:
    # null for empty ids, which do not take part
    return F.when(F.length(text) > 0, text.rlike(NUMERIC_ID))


def id_format_check(train_ids: DataFrame, score_ids: DataFrame, column: str = "user_id") -> DataFrame:
    """Whether training and scoring ids agree on being purely numeric.

    A side is numeric when every non-empty id, as decimal text, is optional
    leading '-' signs followed by ASCII digits. Both sides are one aggregate.
    """
    both = train_ids.select(F.lit(True).alias("_train"), F.col(column).cast("string").alias("_id")).unionByName(
        score_ids.select(F.lit(False).alias("_train"), F.col(column).cast("string").alias("_id"))
    )
    ok = _numeric(F.col("_id"))
    out = both.agg(
        F.coalesce(F.bool_and(F.when(F.col("_train"), ok)), F.lit(True)).alias("train_numeric"),
        F.coalesce(F.bool_and(F.when(~F.col("_train"), ok)), F.lit(True)).alias("score_numeric"),
    )
    return out.withColumn("agree", F.col("train_numeric") == F.col("score_numeric"))
