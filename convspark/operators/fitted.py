"""Transforms fitted on the training split and applied to every row.

Fitting produces a table bounded by a declared parameter (one row per list
position, or the ``top_n`` kept ids), never by the data size; it is either
collected into literal expressions, as MLlib's own scalers do, or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convspark.sources.samples import ROW_POS


def signed_log1p(x: Column) -> Column:
    """``sign(x) * ln(1 + |x|)``; NaN stays NaN."""
    return F.signum(x) * F.log1p(F.abs(x))


def fit_dense_stats(train: DataFrame, column: str) -> list[tuple[int, float | None, float | None]]:
    """Per list position: mean and sample standard deviation of ``signed_log1p`` over non-NaN values.

    Returns ``(position, mean, std)`` for every position seen in a train list;
    the table has one row per position, bounded by the declared width.
    """
    values = train.select(F.posexplode(F.col(column)).alias("k", "x")).filter(
        F.col("x").isNotNull() & ~F.isnan(F.col("x"))
    )
    g = signed_log1p(F.col("x").cast("double"))
    stats = values.groupBy("k").agg(F.avg(g).alias("m"), F.stddev_samp(g).alias("s")).orderBy("k").collect()
    return [(int(r["k"]), r["m"], r["s"]) for r in stats]


def normalize_dense(rows: DataFrame, column: str, stats: list[tuple[int, float | None, float | None]]) -> Column:
    """Standardised ``signed_log1p`` per position; 0 where the deviation is 0 or undefined.

    NaN stays NaN, a null list stays null and list lengths are kept.
    """
    usable = {k: (m, s) for k, m, s in stats if m is not None and s is not None and s != 0.0}
    width = max(usable) + 1 if usable else 0
    means = F.array(*[F.lit(float(usable[k][0]) if k in usable else 0.0) for k in range(width)]) if width else None
    stds = F.array(*[F.lit(float(usable[k][1]) if k in usable else 0.0) for k in range(width)]) if width else None

    def one(x: Column, i: Column) -> Column:
        xd = x.cast("double")
        if means is None:
            scaled = F.lit(0.0)
        else:
            s = F.when(i < F.lit(width), F.get(stds, i)).otherwise(F.lit(0.0))
            m = F.when(i < F.lit(width), F.get(means, i)).otherwise(F.lit(0.0))
            scaled = F.when(s != F.lit(0.0), (signed_log1p(xd) - m) / s).otherwise(F.lit(0.0))
        return F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(xd), F.lit(float("nan"))).otherwise(scaled)

    return F.transform(F.col(column), one)


def top_ids(train: DataFrame, id_col: str, top_n: int) -> DataFrame:
    """The ``top_n`` most frequent non-zero ids of the train rows, ties to the smaller id.

    Counting is a partial + final aggregate; the ordered limit keeps ``top_n``
    rows per task before merging, so the result stays ``top_n`` rows.
    """
    counts = train.filter(F.col(id_col) > 0).groupBy(id_col).agg(F.count(F.lit(1)).alias("freq"))
    return counts.orderBy(F.col("freq").desc(), F.col(id_col).asc()).limit(top_n).select(F.col(id_col).alias("_kept"))


def prune_to(rows: DataFrame, id_col: str, kept: DataFrame, out: str = "pruned") -> DataFrame:
    """``out``: the id where it is kept, else 0; ``kept`` has at most ``top_n`` rows and is broadcast."""
    joined = rows.join(F.broadcast(kept), rows[id_col] == F.col("_kept"), "left")
    return joined.select(
        ROW_POS, F.when(F.col("_kept").isNotNull(), F.col(id_col)).otherwise(F.lit(0).cast("long")).alias(out)
    )
