"""Embedding lookups and pooling over exported embedding tables.

An embedding table is ``(feature, id, vector array<float>)``. Ids are looked
up with equi-joins on ``id`` against one feature's rows:

* Only non-zero ids are joined. Id 0 (padding, cleaned or clipped ids) is by
  far the most common key, so it skips the join and yields zeros directly;
  it never becomes a hot join key.
* Spark broadcasts a feature's table if its statistics say that it is small;
  larger tables (vocabularies of hundreds of millions) are joined by a
  shuffle, where adaptive execution splits hot ids.
* Lists (multi-hot ids, history events) are exploded to one row per
  position, joined, and regrouped by ``row_pos``. A group holds at most the
  list's declared width or maximum length, so regrouping never gathers an
  unbounded group into one task.
* Pooling, attention and crosses are computed inside each row on the
  regrouped arrays, with no further shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.functions import vectors
from convspark.manifest import Feature
from convspark.operators.features import feature_slots
from convspark.sources.samples import ROW_POS

WIDTH = 8


def feature_table(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, id, vector)`` rows of some features."""
    return table.filter(F.col("feature").isin(*features)).select("feature", "id", "vector")


def _join_key(id_col: Column, real: Column, spread: Column) -> Column:
    """The id where it is a real key, else a distinct negative number that matches no table row.

    Padding and missing ids are the commonest keys; giving each its own
    negative key spreads them over the shuffle instead of one partition.
    """
    return F.when(real, id_col).otherwise(F.lit(-1) - spread)


def lookup(rows: DataFrame, id_col: str, table: DataFrame, feature: str, out: str, padding_id: int | None = 0,
           width: int = WIDTH, spread: Column | None = None) -> DataFrame:
    """Add ``out``: the vector of ``id_col`` in ``feature``'s table; zeros for padding or unknown ids.

    ``padding_id`` is the id that embeds as zeros without a lookup (0 for id
    features); None makes every id a real key (hour and day tables).
    ``spread`` (default ``row_pos``) numbers rows so keyless ones spread out.
    """
    vecs = feature_table(table, [feature]).select(F.col("id").alias("_lk_id"), F.col("vector").alias("_lk_vec"))
    key = F.col(id_col)
    real = key.isNotNull() if padding_id is None else key.isNotNull() & (key != F.lit(padding_id))
    keyed = rows.withColumn("_lk_key", _join_key(key, real, spread if spread is not None else F.col(ROW_POS)))
    found = keyed.join(vecs, keyed["_lk_key"] == vecs["_lk_id"], "left")
    return found.withColumn(out, F.coalesce(F.col("_lk_vec"), vectors.zeros(width))).drop("_lk_key", "_lk_id", "_lk_vec")


def _tagged_ids(column: str, feature: str) -> Column:
    ids = F.filter(F.coalesce(F.col(column).cast("array<bigint>"), F.array().cast("array<bigint>")), lambda v: v > 0)
    return F.transform(ids, lambda v: F.struct(F.lit(feature).alias("feature"), v.alias("id")))


def pool_ids(rows: DataFrame, lists: Sequence[tuple[str, str, str]], table: DataFrame, width: int = WIDTH) -> DataFrame:
    """Mean vector over the non-zero ids of id lists, one output per list.

    ``lists`` holds ``(list column, table feature, output name)``; the lists
    must already be cleaned, clipped and padded to their declared width.
    Repeated ids count each time; an id without a table row counts as a zero
    vector; a list without non-zero ids gives zeros. Returns ``row_pos`` and
    the outputs, one row per input row. All lists share one join against
    the table rows of their features and one regroup by ``row_pos``.
    """
    tagged = F.flatten(F.array(*[_tagged_ids(c, feature) for c, feature, _ in lists]))
    # rows without any id keep one null entry, so every input row reaches the regroup
    exploded = rows.select(ROW_POS, F.explode_outer(tagged).alias("e")).select(
        ROW_POS, F.col("e.feature").alias("feature"), F.col("e.id").alias("id")
    )
    vecs = feature_table(table, [feature for _, feature, _ in lists]).select(
        F.col("feature").alias("_pf"), F.col("id").alias("_pid"), F.col("vector").alias("vec")
    )
    keyed = exploded.withColumn("_key", _join_key(F.col("id"), F.col("id").isNotNull(), F.col(ROW_POS)))
    joined = keyed.join(vecs, (keyed["feature"] == vecs["_pf"]) & (keyed["_key"] == vecs["_pid"]), "left")
    aggs = []
    for i, (_, feature, _) in enumerate(lists):
        mine = F.col("feature") == F.lit(feature)
        aggs.append(F.collect_list(F.when(mine, F.coalesce(F.col("vec"), vectors.zeros(width)))).alias(f"_v{i}"))
    grouped = joined.groupBy(ROW_POS).agg(*aggs)
    return grouped.select(
        ROW_POS,
        *[vectors.mean_vectors(F.col(f"_v{i}"), width, F.array_size(f"_v{i}")).alias(out) for i, (_, _, out) in enumerate(lists)],
    )


def embed_events(
    rows: DataFrame,
    sides: Sequence[tuple[str, str]],
    times_col: str,
    length_col: str,
    table: DataFrame,
    bucket_feature: str | None,
    carry: Sequence[str] = (),
    width: int = WIDTH,
    time_weights: Sequence[float] = (),
) -> DataFrame:
    """Per row, ``events``: for positions below the length, the vectors of all sides one after the other, each plus the time's vector.

    ``sides`` pairs each id list column with its feature in ``table``. ``times_col`` holds time buckets, whose vectors
    are those of ``bucket_feature``; without it, log time deltas, whose vector is the delta times ``time_weights`` (so that
    padding adds nothing). The lists are cut, cleaned and padded; id 0, bucket 0 or a missing table row contribute zeros.
    ``carry`` columns are constant per row and kept. Returns ``row_pos``, ``carry`` and ``events``.
    """
    carry = list(carry)
    n = F.col(length_col)
    ids = [f"_id_{i}" for i in range(len(sides))]
    zipped = F.arrays_zip(
        *(F.slice(F.col(column), 1, n).alias(i) for i, (column, _) in zip(ids, sides)),
        F.slice(F.col(times_col), 1, n).alias("time"),
    )
    exploded = rows.select(ROW_POS, *carry, F.posexplode_outer(zipped).alias("i", "e")).select(
        ROW_POS, *carry, "i", *(F.col(f"e.{i}").alias(i) for i in ids), F.col("e.time").alias("time")
    )
    found = exploded
    for i, (_, feature) in zip(ids, sides):
        found = lookup(found, i, table, feature, f"{i}_vector", padding_id=0, width=width)
    if bucket_feature is None:
        found = found.withColumn("_time", F.array(*((F.col("time") * w).cast("float") for w in time_weights)))
    else:
        found = lookup(found.withColumn("time", F.col("time").cast("long")), "time", table, bucket_feature, "_time", padding_id=0, width=width)
    vector = F.concat(*(vectors.add(F.col(f"{i}_vector"), F.col("_time")) for i in ids))
    event = F.when(F.col("i").isNotNull(), F.struct(F.col("i"), vector.alias("v")))
    grouped = found.groupBy(ROW_POS).agg(
        *[F.first(c).alias(c) for c in carry], F.sort_array(F.collect_list(event)).alias("_ev")
    )
    return grouped.select(ROW_POS, *carry, F.transform("_ev", lambda s: s["v"]).alias("events"))


def weighted_ids(ids: Column, slot: int, feature: str, count: Column) -> Column:
    """The ids above 0 of a list as entries for ``sum_slots``, which then gives their vectors' sum over ``count``."""
    share = F.lit(1.0) / F.greatest(count, F.lit(1))
    return F.transform(
        F.filter(ids, lambda v: v > 0),
        lambda v: F.struct(F.lit(slot).alias("slot"), F.lit(feature).alias("feature"), v.cast("long").alias("id"), share.alias("share")),
    )


def sum_slots(rows: DataFrame, entries: Sequence[Column], table: DataFrame, width: int = WIDTH) -> DataFrame:
    """``row_pos`` and ``slots``, a map from slot to the weighted sum of its ids' vectors; slots and rows without any are left out.

    The entries of all features share one join with ``table``. They are summed per (row, slot) before they are
    shuffled, so that lists of any length come down to one vector for each slot.
    """
    each = rows.select(ROW_POS, F.explode(F.concat(*entries)).alias("e")).select(ROW_POS, "e.*")
    found = each.join(table.select("feature", "id", "vector"), ["feature", "id"])
    sums = found.groupBy(ROW_POS, "slot").agg(*(F.sum(F.get("vector", F.lit(k)) * F.col("share")).alias(f"_{k}") for k in range(width)))
    vector = F.array(*(F.col(f"_{k}").cast("float") for k in range(width)))
    return sums.groupBy(ROW_POS).agg(F.map_from_entries(F.collect_list(F.struct("slot", vector))).alias("slots"))


def pool_events(events: Column, width: int = WIDTH) -> Column:
    """Mean of a row's event vectors; zeros when there are none."""
    return vectors.mean_vectors(events, width, F.array_size(events))


def attention_pool(
    events: Column, target: Column, width: int = WIDTH, scorer: Callable[[Column, Column], Column] = vectors.dot
) -> Column:
    """Softmax-weighted sum of event vectors, weights from ``scorer(target, event)``; zeros when empty.

    One pass over the events with an online softmax: the accumulator keeps
    the running maximum score, the normaliser and the weighted sum, both
    rescaled whenever the maximum grows, so ``exp`` never overflows and each
    event is scored once.
    """
    init = F.struct(
        F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("z"), vectors.zeros(width, "double").alias("acc")
    )

    def step(state: Column, x: Column) -> Column:
        s, e = x["s"], x["e"]
        m = F.greatest(state["m"], s)
        old = F.exp(state["m"] - m)
        new = F.exp(s - m)
        return F.struct(
            m.alias("m"),
            (state["z"] * old + new).alias("z"),
            F.zip_with(state["acc"], e, lambda a, v: a * old + v * new).alias("acc"),
        )

    def finish(state: Column) -> Column:
        return F.transform(state["acc"], lambda a: (a / state["z"]).cast("float"))

    # scored once per event, so the step below only combines numbers already computed
    scored = F.transform(events, lambda e: F.struct(scorer(target, e).alias("s"), e.alias("e")))
    pooled = F.aggregate(scored, init, step, finish)
    return F.when(F.array_size(events) > 0, pooled).otherwise(vectors.zeros(width))


def cross(u: Column, v: Column) -> Column:
    """Element-wise product of two pooled vectors, as float."""
    return F.zip_with(u, v, lambda a, b: (a * b).cast("float"))


def fingerprint(table: DataFrame) -> DataFrame:
    """``n_tables``, ``n_params`` and an order-free content digest of an embedding table.

    Each row hashes to 128 bits (``md5`` of its feature, id and vector text),
    split into two 64-bit halves; the halves are summed as exact decimals
    over all rows, so the digest depends only on the multiset of rows and not
    on order or partitioning. The digest is the ``sha2`` of the two sums.
    """
    row_text = F.concat_ws(
        "\u0001", F.col("feature"), F.col("id").cast("string"), F.array_join(F.transform("vector", lambda x: F.coalesce(x.cast("string"), F.lit("null"))), ",")
    )
    h = F.md5(row_text)
    hi = F.conv(F.substring(h, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 17, 16), 16, 10).cast("decimal(38,0)")
    summary = table.agg(
        F.countDistinct("feature").cast("long").alias("n_tables"),
        F.coalesce(F.sum(F.array_size("vector")), F.lit(0)).cast("long").alias("n_params"),
        F.coalesce(F.sum(hi), F.lit(0)).cast("decimal(38,0)").alias("_hi"),
        F.coalesce(F.sum(lo), F.lit(0)).cast("decimal(38,0)").alias("_lo"),
        F.count(F.lit(1)).alias("_n"),
    )
    digest = F.sha2(F.concat_ws(":", F.col("_n").cast("string"), F.col("_hi").cast("string"), F.col("_lo").cast("string")), 256)
    return summary.select("n_tables", "n_params", digest.alias("digest"))


def embedding_coverage(
    train: DataFrame,
    evals: DataFrame,
    features: Sequence[Feature],
    table: DataFrame,
    tolerance: float = 0.05,
) -> DataFrame:
    """Per id feature: how many of the ids a lookup would send have no exported vector, on both sides.

    The ids are a feature's slots as the model sees them (first ``dim`` ids of
    a list, cleaned and clipped), without zeros: padding never reaches the
    table. Each side is counted per (feature, id) first, which map-side
    combines hot ids, and only those distinct keys are joined with the table
    keys. ``*_missing_rate`` is ``missing / max(1, ids)``; ``drift`` is true
    when scoring misses more than ``tolerance`` above training.
    Returns one row per feature, in the order given.
    """
    names = [f.column for f in features]

    def feature_ids(df: DataFrame, f: Feature) -> Column:
        name = F.lit(f.column)
        return F.transform(F.filter(feature_slots(df, f), lambda v: v > 0), lambda v: F.struct(name.alias("feature"), v.alias("id")))

    def side_ids(df: DataFrame, side: str) -> DataFrame:
        lists = [feature_ids(df, f) for f in features]
        tagged = df.select(F.explode(F.concat(*lists)).alias("_e")).select("_e.feature", "_e.id")
        return tagged.groupBy("feature", "id").agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))

    counted = side_ids(train, "train").unionByName(side_ids(evals, "eval"))
    known = table.filter(F.col("feature").isin(*names)).select("feature", "id", F.lit(True).alias("_known")).dropDuplicates(["feature", "id"])
    joined = counted.join(known, ["feature", "id"], "left")
    missing = F.col("_known").isNull()

    def total(side: str, only_missing: bool = False) -> Column:
        cond = F.col("side") == F.lit(side)
        if only_missing:
            cond = cond & missing
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    per_feature = joined.groupBy("feature").agg(
        total("train").alias("train_ids"), total("train", True).alias("train_missing"),
        total("eval").alias("eval_ids"), total("eval", True).alias("eval_missing"),
    )
    order = train.sparkSession.createDataFrame([(c, i) for i, c in enumerate(names)], "feature string, _order int")
    zero = F.lit(0).cast("long")
    out = order.join(per_feature, "feature", "left").select(
        F.col("feature").alias("column"), "_order",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("train_ids", "train_missing", "eval_ids", "eval_missing")],
    )
    def rate(missing_col: str, ids_col: str) -> Column:
        return F.col(missing_col) / F.greatest(F.col(ids_col), F.lit(1)).cast("double")

    return out.select(
        "column", "train_ids", "train_missing", "eval_ids", "eval_missing",
        rate("train_missing", "train_ids").alias("train_missing_rate"),
        rate("eval_missing", "eval_ids").alias("eval_missing_rate"),
        (rate("eval_missing", "eval_ids") > rate("train_missing", "train_ids") + F.lit(tolerance)).alias("drift"),
        "_order",
    ).orderBy("_order").drop("_order")
