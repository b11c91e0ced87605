"""Distance statistics: counts, exact means, sample deviations, extremes, quartiles.

Everything is computed from a per-value frequency table, so one pass over the
trips feeds both the moments and the exact quartiles, and a hot group (one
zone or file holding a large share of all trips) costs no more than its
number of distinct distances.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import WHOLE, cents, round_ratio, sqrt_rounded
from tripmart.functions.memo import per_jvm
from tripmart.operators.percentiles import (
    frequency_table,
    percentile_aggs,
    percentile_value,
    summarise_cumulative,
    with_cumulative_counts,
)

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")


def mean_col(prefix: str, places: int = 4, precision: int = 14) -> Column:
    """Exact mean from hundredths sums, rounded half up."""
    return round_ratio(F.col(f"_s_{prefix}"), F.col("_cnt").cast(WHOLE) * 100, places, precision)


def stddev_col(prefix: str, places: int = 4) -> Column:
    """Sample deviation from exact sums in hundredths: sqrt((nΣx² - (Σx)²) / (n(n-1))) / 100."""
    n = F.col("_cnt").cast(WHOLE)
    num = n * F.col(f"_ss_{prefix}") - F.col(f"_s_{prefix}") * F.col(f"_s_{prefix}")
    den = n * (n - 1) * 10_000
    return F.when(n >= 2, sqrt_rounded(num, den, places)).cast(f"decimal(14,{places})")


def distance_summary(
    trusted: DataFrame,
    groups: Sequence[str] = (),
    with_km: bool = True,
    with_quartiles: bool = True,
) -> DataFrame:
    """Per group: trips, mean/deviation/extremes of miles, exact quartiles, km moments.

    One aggregation builds a (groups, distance_miles) frequency table carrying
    the km sums; a window over it and a second aggregation finish the job.
    With no groups the result is one row, also on empty input.
    """
    groups = tuple(groups)
    extras, aggs, cols = summary_expressions(groups, with_km, with_quartiles)
    freq = frequency_table(trusted, "distance_miles", groups, extras)
    source = with_cumulative_counts(freq, "distance_miles", groups) if with_quartiles else freq
    return summarise_cumulative(source, groups, aggs).select(*cols)


@per_jvm
def summary_expressions(groups: tuple, with_km: bool, with_quartiles: bool):
    """(frequency-table extras, summary aggregates, output columns) for :func:`distance_summary`."""
    x = cents(F.col("distance_miles"))
    extras = []
    if with_km:
        y = cents(F.col("distance_km"))
        extras = [
            F.sum(y).cast(WHOLE).alias("_ky"),
            F.sum(y * y).cast(WHOLE).alias("_kyy"),
            F.min("distance_km").alias("_kmin"),
            F.max("distance_km").alias("_kmax"),
        ]
    n = F.col("_n").cast(WHOLE)
    aggs = [
        F.sum("_n").alias("_cnt"),
        F.sum(n * x).cast(WHOLE).alias("_s_miles"),
        F.sum(n * x * x).cast(WHOLE).alias("_ss_miles"),
        F.min("distance_miles").alias("min_miles"),
        F.max("distance_miles").alias("max_miles"),
    ]
    if with_km:
        aggs += [
            F.sum("_ky").cast(WHOLE).alias("_s_km"),
            F.sum("_kyy").cast(WHOLE).alias("_ss_km"),
            F.min("_kmin").alias("min_km"),
            F.max("_kmax").alias("max_km"),
        ]
    if with_quartiles:
        aggs += percentile_aggs("distance_miles", QUARTILES)
    cols = [
        *groups,
        F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("trips"),
        mean_col("miles").alias("mean_miles"),
        stddev_col("miles").alias("stddev_miles"),
        F.col("min_miles"),
    ]
    if with_quartiles:
        cols += [
            percentile_value(i).cast("decimal(14,4)").alias(f"{name}_miles")
            for i, name in enumerate(QUARTILE_NAMES)
        ]
    cols.append(F.col("max_miles"))
    if with_km:
        cols += [
            mean_col("km").alias("mean_km"),
            stddev_col("km").alias("stddev_km"),
            F.col("min_km"),
            F.col("max_km"),
        ]
    return extras, aggs, cols
