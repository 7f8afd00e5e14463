"""Score conversions and per-row loss terms over logits and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-7
INF = float("inf")


def is_finite(z: Column) -> Column:
    """Not NaN and not +-infinity (and not null)."""
    return z.isNotNull() & ~F.isnan(z) & (F.abs(z) != F.lit(INF))


def sigmoid(z: Column) -> Column:
    """``1 / (1 + exp(-z))``: +inf gives 1, -inf gives 0, NaN stays NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z.cast("double")))


def clamp_probability(p: Column, eps: float = EPS) -> Column:
    """Clamp to ``[eps, 1 - eps]``. NaN must be handled before: ``least`` would hide it."""
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def lenient_probability(z: Column) -> Column:
    """Probability with repair: NaN -> 0, +inf -> 1, -inf -> 0."""
    return F.when(F.isnan(z), F.lit(0.0)).otherwise(sigmoid(z))


def strict_probability(z: Column) -> Column:
    """Clamped probability, null where the probability is not finite."""
    p = sigmoid(z)
    return F.when(is_finite(p), clamp_probability(p))


def log_loss_term(p: Column, y: Column) -> Column:
    """``-(y ln q + (1 - y) ln(1 - q))`` with q the clamped probability."""
    q = clamp_probability(p)
    yd = y.cast("double")
    return -(yd * F.log(q) + (F.lit(1.0) - yd) * F.log(F.lit(1.0) - q))


def bce_with_logits(z: Column, y: Column) -> Column:
    """Stable unclamped cross-entropy: ``max(z, 0) - z y + ln(1 + exp(-|z|))``."""
    zd = z.cast("double")
    return F.greatest(zd, F.lit(0.0)) - zd * y.cast("double") + F.log1p(F.exp(-F.abs(zd)))


def focal_term(z: Column, y: Column, alpha: float = 0.25, gamma: float = 2.0) -> Column:
    """``alpha_t (1 - p_t)^gamma bce`` with alpha weighting positives."""
    p = sigmoid(z)
    pos = y == F.lit(1)
    p_t = F.when(pos, p).otherwise(F.lit(1.0) - p)
    alpha_t = F.when(pos, F.lit(alpha)).otherwise(F.lit(1.0 - alpha))
    return alpha_t * F.pow(F.lit(1.0) - p_t, F.lit(gamma)) * bce_with_logits(z, y)
