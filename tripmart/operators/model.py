"""Fare plausibility: least-squares fit of the total charged on distance and duration.

The heavy part is one aggregation of exact sums over all trips (partial on
every executor).  Solving the resulting 3x3 normal equations is done with
exact rational arithmetic in a single small task, so collinear inputs are
detected exactly rather than through a floating-point threshold.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.exact import WHOLE, cents

FIT_SCHEMA = "trips bigint, intercept double, per_mile double, per_minute double, r2 double"
SUMS = ["n", "a", "b", "y", "aa", "bb", "ab", "ay", "by", "yy"]


def fit_from_sums(row: dict) -> dict:
    """OLS of y on (1, a, b) from exact sums in hundredths; NULLs when not unique."""
    n = int(row["n"] or 0)
    out = {"trips": n, "intercept": None, "per_mile": None, "per_minute": None, "r2": None}
    if n < 3:
        return out
    s = {k: Fraction(int(row[k])) for k in SUMS[1:]}
    # Centred cross-products, scaled by n to stay integral.
    saa = n * s["aa"] - s["a"] ** 2
    sbb = n * s["bb"] - s["b"] ** 2
    sab = n * s["ab"] - s["a"] * s["b"]
    say = n * s["ay"] - s["a"] * s["y"]
    sby = n * s["by"] - s["b"] * s["y"]
    syy = n * s["yy"] - s["y"] ** 2
    det = saa * sbb - sab * sab
    if det == 0 or syy == 0:
        return out
    b1 = (say * sbb - sby * sab) / det
    b2 = (sby * saa - say * sab) / det
    # Sums are in hundredths of each unit; the slopes are scale-free, the intercept is in cents.
    intercept = (s["y"] - b1 * s["a"] - b2 * s["b"]) / n / 100
    sse = syy - b1 * say - b2 * sby
    r2 = 1 - sse / syy
    out.update(intercept=float(intercept), per_mile=float(b1), per_minute=float(b2), r2=float(r2))
    return out


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame([fit_from_sums(r) for r in pdf.to_dict("records")], columns=[
            "trips", "intercept", "per_mile", "per_minute", "r2"
        ])


def fare_plausibility_model(trusted: DataFrame) -> DataFrame:
    """Fit ``total_amount = intercept + per_mile * miles + per_minute * minutes`` by OLS."""
    a = cents(F.col("distance_miles"))
    b = cents(F.col("duration_minutes"))
    y = cents(F.col("total_amount"))
    fit_rows = trusted.filter(F.col("total_amount").isNotNull())
    sums = fit_rows.agg(
        F.count(F.lit(1)).cast(WHOLE).alias("n"),
        *[F.coalesce(F.sum(e).cast(WHOLE), F.lit(0).cast(WHOLE)).alias(k) for k, e in [
            ("a", a), ("b", b), ("y", y), ("aa", a * a), ("bb", b * b), ("ab", a * b),
            ("ay", a * y), ("by", b * y), ("yy", y * y),
        ]],
    )
    as_text = sums.select(*[F.col(k).cast("string").alias(k) for k in SUMS])
    return as_text.mapInPandas(_solve, FIT_SCHEMA)
