"""Point-in-time behaviour histories and per-user history statistics.

Both are as-of computations: for each sample, what happened strictly before
its timestamp for the same user. Neither pairs a sample with all of its
user's events (a heavy user would make that quadratic); both use running
counts over the user's time-ordered stream, computed with range-partitioned
running totals so a user holding a tenth of all rows is split across tasks.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.manifest import DEFAULT_MAX_LENS
from convspark.operators.ordered import running_totals
from convspark.sources.samples import ROW_POS


def build_histories(
    samples: DataFrame,
    actions: DataFrame,
    domains: Sequence[str],
    max_len: int = 256,
) -> DataFrame:
    """Per (sample, domain): the user's latest ``max_len`` actions strictly before the sample.

    ``samples`` has ``row_pos``, ``user_id``, ``timestamp``; ``actions`` has
    ``action_id``, ``user_id``, ``domain``, ``event_ts``, ``item_id``,
    ``side_id``. Re-delivered actions count once; null times are ignored.
    Lists are newest first by (event_ts, action_id): ``items``, ``sides``
    (null side as 0) and ``times``; no earlier action gives empty lists.

    Plan: actions and samples form one stream per (user, domain) ordered by
    time, samples before actions of the same second. A running count of
    actions gives each action its rank and each sample the number of earlier
    actions ``n``. Actions are grouped into chunks of ``max_len`` ranks; a
    window of two consecutive chunks covers ranks ``[n - L, n)``, so each
    sample joins exactly one window row and keeps the ranks it needs.
    """
    L = max_len
    acts = (
        actions.filter(F.col("event_ts").isNotNull() & F.col("domain").isin(*domains))
        .dropDuplicates(["action_id"])
        .select("user_id", "domain", "event_ts", "action_id", "item_id", "side_id")
    )
    probes = samples.select(ROW_POS, "user_id", "timestamp").withColumn(
        "domain", F.explode(F.array(*[F.lit(d) for d in domains]))
    )
    stream = acts.select(
        "user_id", "domain", F.col("event_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.col("action_id").alias("_tie"), F.lit(1).cast("long").alias("_act"),
        "item_id", "side_id",
    ).unionByName(
        probes.select(
            "user_id", "domain", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"),
            F.col(ROW_POS).alias("_tie"), F.lit(0).cast("long").alias("_act"),
            F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("long").alias("side_id"),
        )
    )
    counted = running_totals(stream, ["user_id", "domain"], ["_t", "_kind", "_tie"], sum_cols=["_act"])
    counted = counted.withColumnRenamed("_act_before", "_n")

    ranked = counted.filter(F.col("_kind") == 1).select(
        "user_id", "domain", "_n", "_t", "_tie", "item_id", "side_id",
        F.floor(F.col("_n") / F.lit(L)).cast("long").alias("_chunk"),
    )
    windows = (
        ranked.withColumn("_key", F.explode(F.array(F.col("_chunk"), F.col("_chunk") + 1)))
        .groupBy("user_id", "domain", "_key")
        .agg(
            F.collect_list(
                F.struct(
                    F.col("_n").alias("r"), F.col("_t").alias("t"), F.col("item_id").alias("item"),
                    F.coalesce(F.col("side_id"), F.lit(0).cast("long")).alias("side"),
                )
            ).alias("_events")
        )
    )
    asks = counted.filter(F.col("_kind") == 0).select(
        F.col("_tie").alias(ROW_POS), "user_id", "domain", "_n",
        F.when(F.col("_n") > 0, F.floor((F.col("_n") - 1) / F.lit(L))).cast("long").alias("_key"),
    )
    joined = asks.join(windows, ["user_id", "domain", "_key"], "left")
    n = F.col("_n")
    kept = F.sort_array(
        F.filter(F.coalesce(F.col("_events"), F.array()), lambda e: (e["r"] >= n - F.lit(L)) & (e["r"] < n)),
        asc=False,
    )
    return joined.select(
        ROW_POS,
        "domain",
        F.transform(kept, lambda e: e["item"]).cast("array<bigint>").alias("items"),
        F.transform(kept, lambda e: e["side"]).cast("array<bigint>").alias("sides"),
        F.transform(kept, lambda e: e["t"]).cast("array<bigint>").alias("times"),
    )


OTHER_MAX_LEN = 256


def latest_actions(actions: DataFrame, max_lens: Mapping[str, int] | None = None) -> DataFrame:
    """Each (user, domain)'s latest actions by (event_ts, action_id), as many as the domain's maximum length.

    Actions delivered more than once count once; those without a time are ignored. Domains without a
    maximum in ``max_lens`` keep 256. Spark ranks within each task before it shuffles, so a
    user with many actions sends no more than a history from each.
    """
    max_lens = DEFAULT_MAX_LENS if max_lens is None else max_lens
    columns = ["user_id", "domain", "event_ts", "action_id", "item_id", "side_id"]
    newest = Window.partitionBy("user_id", "domain").orderBy(F.desc("event_ts"), F.desc("action_id"))
    longest = F.lit(OTHER_MAX_LEN)
    for domain, length in max_lens.items():
        longest = F.when(F.col("domain") == domain, length).otherwise(longest)
    once = actions.where("event_ts is not null").select(*columns).dropDuplicates(["user_id", "domain", "event_ts", "action_id"])
    ranked = once.withColumn("_rank", F.row_number().over(newest))
    ranked = ranked.where(F.col("_rank") <= max([OTHER_MAX_LEN, *max_lens.values()]))
    return ranked.where(F.col("_rank") <= longest).select(*columns)


def drop_future_events(rows: DataFrame, time_column: str, side_columns: Sequence[str]) -> DataFrame:
    """Remove positions whose time is at or after the row's timestamp from a domain's parallel lists.

    A position is dropped from every list when the time list holds a non-null
    ``t >= timestamp`` there; side positions beyond the time list are kept.
    Null lists stay null.
    """
    times = F.col(time_column)
    ts = F.col("timestamp")

    def keep(_, i):
        return F.coalesce(~(F.get(times, i) >= ts), F.lit(True))

    out = rows
    for c in [*side_columns, time_column]:
        out = out.withColumn(c, F.filter(F.col(c), keep))
    return out


def entity_rate_features(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Point-in-time statistics per key: prior sample count, click and conversion rates, recency.

    Prior rows are the key's rows with a strictly smaller timestamp. Rows are
    first collapsed per (key, timestamp), so equal-second rows never see each
    other; running sums then give the prior counts.
    """
    lt = F.col("label_type")
    per_second = rows.groupBy(key, "timestamp").agg(
        F.count(F.lit(1)).cast("long").alias("_n"),
        F.count_if(lt.isin(1, 2)).cast("long").alias("_clicks"),
        F.count_if(lt == 2).cast("long").alias("_convs"),
    ).withColumn("_ts", F.col("timestamp"))
    prior = running_totals(per_second, [key], ["timestamp"], sum_cols=["_n", "_clicks", "_convs"], max_cols=["_ts"])
    n = F.col("_n_before")
    stats = prior.select(
        key,
        "timestamp",
        n.alias("prior_n"),
        F.when(n > 0, F.col("_clicks_before") / n).alias("prior_click_rate"),
        F.when(n > 0, F.col("_convs_before") / n).alias("prior_conv_rate"),
        (F.col("timestamp") - F.col("_ts_before")).alias("since_last"),
    )
    return rows.select(ROW_POS, key, "timestamp").join(stats, [key, "timestamp"], "left").select(
        ROW_POS, "prior_n", "prior_click_rate", "prior_conv_rate", "since_last"
    )


def known_rates(asks: DataFrame, samples: DataFrame, keys: Sequence[str] = ("user_id", "item_id")) -> DataFrame:
    """What earlier ``samples`` of the same user, and of the same item, told at the time of each row of ``asks``.

    A sample counts for later timestamps, and its label only once ``label_time`` has passed too; a label
    without a time is never known. Adds to ``asks``, per key, ``{name}_n`` (earlier samples) and the shares of them known as
    clicks (label type 1 or 2) and conversions (2): ``{name}_click_rate`` and ``{name}_conv_rate``, null without earlier samples.
    ``name`` is the key without its ending; a null key has none.

    Samples, labels and questions are summed per (key, second) and counted by running totals over each key's
    seconds, so a key with many rows is spread over tasks and no question meets its samples.
    """
    zero, label = F.lit(0).cast("long"), F.col("label_type")

    def told(at: Column, n: Column, clicks: Column, convs: Column) -> Column:
        return F.struct(at.cast("long").alias("_t"), n.cast("long").alias("_n"), clicks.cast("long").alias("_clicks"), convs.cast("long").alias("_convs"))

    def per_key(rows: DataFrame, *events: Column) -> DataFrame:
        ids = F.array(*(F.struct(F.lit(k).alias("_key"), F.col(k).cast("long").alias("_id")) for k in keys))
        tagged = rows.select(F.explode(ids).alias("_k"), F.array(*events).alias("_e")).select("_k.*", F.explode("_e").alias("_e"))
        return tagged.select("_key", "_id", "_e.*").where("_id is not null and _t is not null")

    known_at = F.when(F.col("label_time").isNotNull(), F.greatest("timestamp", "label_time"))
    evidence = per_key(
        samples,
        told(F.col("timestamp"), F.lit(1), zero, zero),
        told(known_at, zero, label.isin(1, 2).cast("int"), (label == 2).cast("int")),
    )
    seconds = evidence.unionByName(per_key(asks, told(F.col("timestamp"), zero, zero, zero)))
    totals = ["_n", "_clicks", "_convs"]
    seconds = seconds.groupBy("_key", "_id", "_t").agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in totals))
    before = running_totals(seconds, ["_key", "_id"], ["_t"], sum_cols=totals)
    out = asks
    for key in keys:
        name, n = key.removesuffix("_id"), F.col("_n_before")
        found = before.where(F.col("_key") == key).select(
            F.col("_id").alias(key), F.col("_t").alias("timestamp"), n.alias(f"{name}_n"),
            F.when(n > 0, F.col("_clicks_before") / n).alias(f"{name}_click_rate"),
            F.when(n > 0, F.col("_convs_before") / n).alias(f"{name}_conv_rate"),
        )
        out = out.join(found, [key, "timestamp"], "left").fillna(0, [f"{name}_n"])
    return out


DAY = 86400


def user_history_features(
    samples: DataFrame,
    actions: DataFrame,
    domains: Sequence[str],
    windows: Sequence[tuple[str, int]] = (("1d", DAY), ("7d", 7 * DAY)),
) -> DataFrame:
    """Per (sample, domain): what the user did in the action log strictly before the sample.

    Columns: ``n_actions`` (re-delivered actions counted once), ``n_actions_{w}``
    for each ``(name, seconds)`` window ``[timestamp - seconds, timestamp)``,
    ``n_items`` (distinct item ids), ``last_action_ts`` and ``since_last``
    (null when the user has no earlier action in the domain). Actions with a
    null time cannot be placed and are left out.

    Plan: one stream per (user, domain) ordered by (time, kind, tie), with
    probes (kind 0) before actions (kind 1) of the same second, so a probe
    counts only strictly earlier actions. Each sample sends a probe at its
    timestamp and one at the start of each window; a window's count is the
    difference of the two running counts. Distinct items come from one extra
    row per (user, domain, item) at the item's first action: the running
    count of those rows is the number of distinct items seen so far. All
    counts are range-partitioned running totals, so a heavy user is split
    across tasks and no sample is ever paired with its user's actions.
    """
    acts = (
        actions.filter(F.col("event_ts").isNotNull() & F.col("domain").isin(*domains))
        .dropDuplicates(["action_id"])
        .select("user_id", "domain", "event_ts", "action_id", "item_id")
    )
    firsts = acts.groupBy("user_id", "domain", "item_id").agg(
        F.min(F.struct("event_ts", "action_id")).alias("_f")
    )
    none = F.lit(None).cast("long")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    probes = samples.select(ROW_POS, "user_id", "timestamp").withColumn(
        "domain", F.explode(F.array(*[F.lit(d) for d in domains]))
    )
    # probe 0 at the sample time, probe k at the start of window k
    offsets = [0] + [seconds for _, seconds in windows]
    probe_rows = probes.withColumn(
        "_probe", F.explode(F.array(*[F.lit(k) for k in range(len(offsets))]))
    ).withColumn("_t", F.col("timestamp") - F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_probe") + 1))
    stream = (
        acts.select(
            "user_id", "domain", F.col("event_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("action_id").alias("_tie"),
            F.lit(-1).alias("_probe"), one.alias("_act"), zero.alias("_first"), F.col("event_ts").alias("_act_ts"),
        )
        .unionByName(
            firsts.select(
                "user_id", "domain", F.col("_f.event_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("_f.action_id").alias("_tie"),
                F.lit(-1).alias("_probe"), zero.alias("_act"), one.alias("_first"), none.alias("_act_ts"),
            )
        )
        .unionByName(
            probe_rows.select(
                "user_id", "domain", "_t", F.lit(0).alias("_kind"), F.col(ROW_POS).alias("_tie"),
                "_probe", zero.alias("_act"), zero.alias("_first"), none.alias("_act_ts"),
            )
        )
    )
    counted = running_totals(
        stream, ["user_id", "domain"], ["_t", "_kind", "_tie", "_probe"], sum_cols=["_act", "_first"], max_cols=["_act_ts"]
    ).filter(F.col("_kind") == 0)
    per_sample = counted.groupBy(F.col("_tie").alias(ROW_POS), "domain").agg(
        *[F.max(F.when(F.col("_probe") == k, F.col("_act_before"))).alias(f"_n{k}") for k in range(len(offsets))],
        F.max(F.when(F.col("_probe") == 0, F.col("_first_before"))).alias("n_items"),
        F.max(F.when(F.col("_probe") == 0, F.col("_act_ts_before"))).alias("last_action_ts"),
        F.max(F.when(F.col("_probe") == 0, F.col("_t"))).alias("timestamp"),
    )
    return per_sample.select(
        ROW_POS,
        "domain",
        F.col("_n0").alias("n_actions"),
        *[(F.col("_n0") - F.col(f"_n{k + 1}")).alias(f"n_actions_{name}") for k, (name, _) in enumerate(windows)],
        "n_items",
        "last_action_ts",
        (F.col("timestamp") - F.col("last_action_ts")).alias("since_last"),
    )
