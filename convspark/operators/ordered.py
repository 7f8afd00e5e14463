"""Running totals within ordered groups, without putting a hot group in one task.

A plain ``Window.partitionBy(group).orderBy(key)`` sends every row of a group
to one task; when one user or one (run, step) holds a third of the rows that
task holds a third of the data. Here the rows are range-partitioned on
(group, key) instead, so a hot group is cut across many partitions. Each
partition computes local running totals, and the totals of the earlier pieces
of a group that spans partitions are added back from a small table with at
most one row per partition (only the first group of a partition can continue
from the previous one), which is therefore safe to broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convspark.session import checkpoint_root

_PID = "_range_pid"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
    inclusive: bool = False,
    num_partitions: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """Add, per row, the sum / max of columns over the earlier rows of its group.

    ``order_cols`` must order the rows of a group totally (ties make the result
    depend on the physical order). With ``inclusive`` the row itself counts.
    Each result column is named ``{col}{suffix}``; sums start at 0, a max over
    no rows is null.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]

    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order_exprs).withColumn(
        _PID, F.spark_partition_id()
    )
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    frame = Window.partitionBy(_PID, *group_cols).orderBy(*order_exprs)
    upto = frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = frame.rowsBetween(Window.unboundedPreceding, -1)

    local = ranged
    for c in sum_cols:
        s = F.sum(F.col(c)).over(upto)
        local = local.withColumn(f"_loc_{c}", s if inclusive else s - F.col(c))
    for c in max_cols:
        local = local.withColumn(f"_loc_{c}", F.max(F.col(c)).over(upto if inclusive else before))

    # totals of each (partition, group) piece; only pieces after the first of their group need an offset
    pieces = ranged.groupBy(_PID, *group_cols).agg(
        *[F.sum(F.col(c)).alias(f"_tot_{c}") for c in sum_cols],
        *[F.max(F.col(c)).alias(f"_tot_{c}") for c in max_cols],
    )
    by_piece = Window.partitionBy(*group_cols).orderBy(_PID) if group_cols else Window.orderBy(_PID)
    prior = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        _PID,
        *group_cols,
        F.row_number().over(by_piece).alias("_piece"),
        *[F.sum(f"_tot_{c}").over(prior).alias(f"_off_{c}") for c in sum_cols],
        *[F.max(f"_tot_{c}").over(prior).alias(f"_off_{c}") for c in max_cols],
    ).filter(F.col("_piece") > 1)
    # at most one continuing group per partition: bounded by the partition count
    offsets = F.broadcast(offsets.drop("_piece"))

    joined = local.join(offsets, _null_safe_on(local, offsets, [_PID, *group_cols]), "left")
    out_cols = [local[c] for c in df.columns]
    for c in sum_cols:
        out_cols.append((local[f"_loc_{c}"] + F.coalesce(offsets[f"_off_{c}"], F.lit(0))).alias(f"{c}{suffix}"))
    for c in max_cols:
        out_cols.append(F.greatest(local[f"_loc_{c}"], offsets[f"_off_{c}"]).alias(f"{c}{suffix}"))
    return joined.select(*out_cols)


def global_rank(df: DataFrame, order_cols: Sequence[str | Column], name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row in a total order, computed without a single-task window."""
    tmp = "_rank_one"
    ranked = running_totals(
        df.withColumn(tmp, F.lit(1).cast("long")), [], order_cols, sum_cols=[tmp], num_partitions=num_partitions
    )
    return ranked.withColumnRenamed(f"{tmp}_before", name).drop(tmp)
