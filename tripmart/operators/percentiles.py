"""Exact and approximate percentiles over possibly skewed groups.

Exact percentiles never gather a group's rows: the values are first
pre-aggregated into a (group, value, count) frequency table with map-side
combine.  A 2-place distance up to 1000 miles has at most 100,001 distinct
values, so even a group holding a third of all trips becomes at most that many
rows.  A window over each group's frequency rows gives cumulative counts, and
the two order statistics around ``h = p * (n - 1)`` are picked out and
interpolated in exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_g"


def frequency_table(df: DataFrame, value: str, groups: Sequence[str] = (), extra_aggs=()) -> DataFrame:
    """(groups..., value, _n, extras...) with one row per distinct non-null value per group."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"), *extra_aggs)
    )


def prob_label(p: float) -> str:
    return "p_" + str(Decimal(str(p))).replace(".", "_")


def _check_prob(p: float) -> tuple[int, int]:
    """The probability as an exact ratio ``num / den`` of whole numbers."""
    dp = Decimal(str(p))
    if not Decimal(0) <= dp <= Decimal(1):
        raise ValueError(f"probability must lie in [0, 1], got {p}")
    return dp.as_integer_ratio()


def with_cumulative_counts(freq: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``_lo``/``_hi`` (0-based positions covered by the row) and ``_total`` per group.

    Both are frames of one ordered window, so Spark sorts each group once.
    """
    keyed = freq if groups else freq.withColumn(GROUP, F.lit(0))
    keys = list(groups) if groups else [GROUP]
    ordered = Window.partitionBy(*keys).orderBy(value)
    return (
        keyed.withColumn("_hi", F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lo", F.col("_hi") - F.col("_n"))
        .withColumn(
            "_total", F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        )
    )


def percentile_aggs(value: str, probs: Sequence[float]) -> list[Column]:
    """Aggregates over cumulative rows giving the two order statistics and the weight per prob.

    With ``p = num / den`` and ``h = p * (n - 1)``, the positions are
    ``k0 = (num * (n - 1)) div den`` and ``k0 + 1`` (capped at ``n - 1``),
    and the weight is ``((num * (n - 1)) mod den) / den``: whole-number work
    on every row, exact fractions only once per group.
    """
    aggs = []
    for i, p in enumerate(probs):
        num, den = _check_prob(p)
        scaled = (F.col("_total") - 1) * F.lit(num)
        k0 = F.call_function("div", scaled, F.lit(den).cast("long"))
        k1 = F.least(k0 + 1, F.col("_total") - 1)
        aggs += [
            F.max(F.when((F.col("_lo") <= k0) & (k0 < F.col("_hi")), F.col(value))).alias(f"_v0_{i}"),
            F.max(F.when((F.col("_lo") <= k1) & (k1 < F.col("_hi")), F.col(value))).alias(f"_v1_{i}"),
            F.max(scaled % F.lit(den)).alias(f"_r_{i}"),
            F.max(F.lit(den)).alias(f"_d_{i}"),
        ]
    return aggs


def percentile_value(i: int, places: int = 4) -> Column:
    """The interpolated percentile ``i`` after :func:`percentile_aggs`, rounded half up."""
    v0 = F.col(f"_v0_{i}").cast("decimal(20,4)")
    v1 = F.col(f"_v1_{i}").cast("decimal(20,4)")
    weight = (F.col(f"_r_{i}").cast("decimal(20,0)") / F.col(f"_d_{i}").cast("decimal(20,0)")).cast("decimal(38,18)")
    exact = v0 + weight * (v1 - v0)
    return F.round(exact, places).cast(f"decimal(38,{places})")


def summarise_cumulative(cum: DataFrame, groups: Sequence[str], aggs: list[Column]) -> DataFrame:
    """Group by ``groups``; with none, a global aggregate that also yields a row on empty input."""
    return cum.groupBy(*groups).agg(*aggs) if groups else cum.agg(*aggs)


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    places: int = 4,
) -> DataFrame:
    """Exact continuous percentiles of ``value`` per group, one column per prob."""
    cum = with_cumulative_counts(frequency_table(df, value, groups), value, groups)
    out = summarise_cumulative(cum, groups, percentile_aggs(value, probs))
    return out.select(*groups, *[percentile_value(i, places).alias(prob_label(p)) for i, p in enumerate(probs)])


def approx_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate percentiles with rank error about ``1 / accuracy`` of the group size.

    Uses Spark's mergeable quantile sketch, so each group is summarised
    partially on every executor and merged, whatever the group's size.
    """
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probs], accuracy)
    agg = [F.count(F.lit(1)).alias("trips"), sketch.alias("_q")]
    grouped = df.groupBy(*groups).agg(*agg) if groups else df.agg(*agg)
    return grouped.select(
        *groups,
        "trips",
        *[F.col("_q")[i].alias(prob_label(p)) for i, p in enumerate(probs)],
    )
