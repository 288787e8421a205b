"""A least-squares periodogram for unevenly sampled series, computed from mergeable moments.

This is the Lomb-Scargle periodogram with a floating mean (Zechmeister and Kürster, 2009). Fitting
one period needs only the means and covariances of the values, the cosine and the sine. Partial
moments merge into those of the whole series, so days are aggregated in parallel and a stored
history is updated incrementally. Moments are centered and extreme values are scaled first, so that
neither a large offset nor an error code of 1e300 causes precision loss or overflow.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VARIABLES = ("value", "cos", "sin")
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))
# Values above this magnitude, or below its reciprocal, are scaled by its square.
_EXTREME_MAGNITUDE = 2.0**300
# Variance thresholds for treating a sinusoid as constant: absolute, and relative to the other one.
_FLAT, _FLAT_BESIDE = 1e-24, 1e-13


def compute_harmonic_moments(
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    periods: Sequence[int],
    part: Column,
) -> DataFrame:
    """Compute moments of the finite ``value`` and the sinusoids at ``at``, per series and period.

    Times and periods are integers, so phases are exact at any date. The series are repartitioned
    by ``part``, such as the day, before being exploded to one row per point and period.
    """
    if not periods or min(periods) < 1:
        raise ValueError("periods must be positive")
    magnitude = F.abs("value")
    scale = F.when(magnitude > _EXTREME_MAGNITUDE, _EXTREME_MAGNITUDE**2).when(
        magnitude < 1 / _EXTREME_MAGNITUDE, _EXTREME_MAGNITUDE**-2
    )
    phase = F.pmod(at, "period") / F.col("period") * math.tau
    partial_moments = (
        points.select(*keys, at, "value", part.alias("_part"))
        .repartition(*keys, "_part")
        .withColumn("scale", scale.otherwise(1.0))
        .withColumn("period", F.explode(F.lit(sorted(set(periods)))))
        .withColumns(
            {
                "value": F.col("value") / F.col("scale"),
                "cos": F.cos(phase),
                "sin": F.sin(phase),
            }
        )
        .groupBy(*keys, "_part", "period", "scale")
        .agg(
            F.count("*").alias("point_count"),
            *(F.avg(name).alias(name) for name in _VARIABLES),
            *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in _PAIRS),
        )
    )
    return merge_moments(partial_moments, keys)


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the moments of disjoint sets of points into one row per series and period."""
    period_window = Window.partitionBy(*keys, "period")
    count = F.col("point_count")
    max_scale = F.max("scale").over(period_window)
    factor = {"value": F.col("scale") / max_scale, "cos": F.lit(1.0), "sin": F.lit(1.0)}
    rescaled = moments.withColumns(
        {"scale": max_scale, "value": F.col("value") * factor["value"]}
        | {f"{a}_{b}": F.col(f"{a}_{b}") * factor[a] * factor[b] for a, b in _PAIRS}
    )
    offsets = {
        f"{name}_offset": F.col(name)
        - F.sum(F.col(name) * count).over(period_window)
        / F.sum(count).over(period_window)
        for name in _VARIABLES
    }

    def weighted_mean(column: Column) -> Column:
        return F.sum(column * count) / F.sum(count)

    def covariance(a: str, b: str) -> Column:
        between_group_term = F.col(f"{a}_offset") * F.col(f"{b}_offset")
        return weighted_mean(F.col(f"{a}_{b}") + between_group_term).alias(f"{a}_{b}")

    return (
        rescaled.withColumns(offsets)
        .groupBy(*keys, "period", "scale")
        .agg(
            F.sum(count).alias("point_count"),
            *(weighted_mean(F.col(name)).alias(name) for name in _VARIABLES),
            *(covariance(*pair) for pair in _PAIRS),
        )
    )


def compute_periodogram(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per series and ``period``, the ``point_count``, the fraction of variance explained by
    a sinusoid of that period (``power``, null for zero variance), and its ``amplitude``.

    A phase shift decorrelates the two components, so each is fitted independently. A component
    that is constant over the sample times, as when they fall every half period, explains nothing.
    """
    phase_shift = F.atan2(2 * F.col("cos_sin"), F.col("cos_cos") - F.col("sin_sin")) / 2

    def project_moments(cos: Column, sin: Column) -> tuple[Column, Column]:
        """Return the variance of a sinusoid combination and its covariance with the values."""
        variance = cos * cos * F.col("cos_cos") + sin * sin * F.col("sin_sin")
        covariance = cos * F.col("value_cos") + sin * F.col("value_sin")
        return variance + 2 * cos * sin * F.col("cos_sin"), covariance

    cos, sin = F.col("_cos"), F.col("_sin")
    components = [project_moments(cos, sin), project_moments(-sin, cos)]
    min_variance = F.greatest(components[0][0] * _FLAT_BESIDE, F.lit(_FLAT))
    coefficients = [
        F.when(var > min_variance, cov / var).otherwise(0.0) for var, cov in components
    ]
    explained_variance = (
        coefficients[0] * components[0][1] + coefficients[1] * components[1][1]
    )
    return moments.withColumns(
        {"_cos": F.cos(phase_shift), "_sin": F.sin(phase_shift)}
    ).select(
        *keys,
        "period",
        "point_count",
        F.try_divide(F.least(explained_variance, "value_value"), "value_value").alias(
            "power"
        ),
        (F.hypot(*coefficients) * F.col("scale")).alias("amplitude"),
    )
