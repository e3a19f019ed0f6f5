"""Similarity measures as Spark column expressions.

Each measure reads the per-pair sums produced by pair statistics:

* ``size``             n, the number of co-ratings of the pair
* ``dot_product``      sum of x*y
* ``rating_sum``       sum of x,  ``rating2_sum``     sum of y
* ``rating_norm_sq``   sum of x^2, ``rating2_norm_sq`` sum of y^2
* ``num_raters``, ``num_raters2``  rating rows of each item

where x rates ``item`` and y rates ``item2``. The sums run over co-ratings
only, so the cosine norms cover only users who rated both items.

Undefined values are NULL rather than NaN or infinity: every division goes
through ``try_divide``, which yields NULL for a zero divisor and keeps the
expressions valid under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A variance term n*sum(x^2) - sum(x)^2 at or below this fraction of
# n*sum(x^2) is floating-point cancellation, and is treated as zero.
CANCELLATION_TOLERANCE = 1e-12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _variance_root(n: Column, s: Column, ss: Column) -> Column:
    term = n * ss - s * s
    return F.when(term > F.lit(CANCELLATION_TOLERANCE) * n * ss, F.sqrt(term))


def pearson_correlation(
    size="size",
    dot_product="dot_product",
    rating_sum="rating_sum",
    rating2_sum="rating2_sum",
    rating_norm_sq="rating_norm_sq",
    rating2_norm_sq="rating2_norm_sq",
) -> Column:
    """(n*Sxy - Sx*Sy) / (sqrt(n*Sxx - Sx^2) * sqrt(n*Syy - Sy^2)).

    NULL for n = 1 or when either side is constant over the co-ratings.
    Not clamped to [-1, 1].
    """
    n = _col(size).cast("double")
    sx, sy = _col(rating_sum), _col(rating2_sum)
    numerator = n * _col(dot_product) - sx * sy
    denominator = _variance_root(n, sx, _col(rating_norm_sq)) * _variance_root(
        n, sy, _col(rating2_norm_sq)
    )
    return F.try_divide(numerator, denominator)


def regularized_correlation(
    correlation: Column | str,
    size="size",
    prior_count: float = 10.0,
    prior_correlation: float = 0.0,
) -> Column:
    """w * r + (1 - w) * prior with w = n / (n + prior_count).

    Shrinks the correlation of pairs with few co-ratings toward the prior.
    A NULL correlation stays NULL.
    """
    n = _col(size).cast("double")
    w = F.try_divide(n, n + F.lit(float(prior_count)))
    return w * _col(correlation) + (F.lit(1.0) - w) * F.lit(float(prior_correlation))


def cosine_similarity(
    dot_product="dot_product",
    rating_norm_sq="rating_norm_sq",
    rating2_norm_sq="rating2_norm_sq",
) -> Column:
    """Sxy / (sqrt(Sxx) * sqrt(Syy)); NULL when either norm is zero."""
    return F.try_divide(
        _col(dot_product), F.sqrt(_col(rating_norm_sq)) * F.sqrt(_col(rating2_norm_sq))
    )


def jaccard_similarity(size="size", num_raters="num_raters", num_raters2="num_raters2") -> Column:
    """n / (num_raters + num_raters2 - n), ignoring rating values.

    With repeated rating rows the union can be zero or smaller than n, so the
    value can exceed 1, be negative, or be NULL; it is returned as computed.
    """
    n = _col(size).cast("double")
    union = _col(num_raters).cast("double") + _col(num_raters2).cast("double") - n
    return F.try_divide(n, union)


def rank_key(score: Column | str, digits: int = 6) -> Column:
    """The score rounded for ranking, so that rounding noise does not reorder ties."""
    return F.round(_col(score), digits)
