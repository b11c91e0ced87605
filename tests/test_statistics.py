"""Exact percentiles, approximate quartiles and the fare fit against brute force."""

import random
from decimal import ROUND_HALF_UP, Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.operators.model import fare_plausibility_model
from tripmart.operators.percentiles import approx_percentiles, exact_percentiles, prob_label

PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0)


def brute_percentile(values, p):
    v = sorted(values)
    h = D(str(p)) * (len(v) - 1)
    k = int(h)
    lo, hi = v[k], v[min(k + 1, len(v) - 1)]
    return (lo + (h - k) * (hi - lo)).quantize(D("0.0001"), rounding=ROUND_HALF_UP)


@pytest.fixture(scope="module")
def groups(spark):
    rnd = random.Random(7)
    rows = []
    # A hot group holding most rows, small groups, a NULL group, a single-row group, repeated values.
    for g, n in [("hot", 3000), ("a", 17), ("b", 2), (None, 40), ("one", 1)]:
        for _ in range(n):
            rows.append((g, D(rnd.choice([rnd.randint(1, 500), rnd.randint(1, 100000)])) / 100))
    rows.append(("a", None))
    return spark.createDataFrame(rows, "g string, miles decimal(10,2)"), rows


def test_exact_percentiles_match_brute_force(groups):
    df, rows = groups
    got = {r["g"]: r for r in exact_percentiles(df, "miles", PROBS, ["g"]).collect()}
    for g in {"hot", "a", "b", None, "one"}:
        values = [v for k, v in rows if k == g and v is not None]
        for p in PROBS:
            assert got[g][prob_label(p)] == brute_percentile(values, p), (g, p)


def test_global_percentiles_and_empty_input(groups):
    df, rows = groups
    values = [v for _, v in rows if v is not None]
    r = exact_percentiles(df, "miles", (0.25, 0.5)).first()
    assert r[prob_label(0.25)] == brute_percentile(values, 0.25)
    empty = exact_percentiles(df.limit(0), "miles", (0.5,)).collect()
    assert len(empty) == 1 and empty[0][0] is None


def test_approximate_quartiles_within_rank_error(groups):
    df, rows = groups
    got = {r["g"]: r for r in approx_percentiles(df.filter(F.col("miles").isNotNull()), "miles", (0.25, 0.5, 0.75), ["g"]).collect()}
    for g in {"hot", "a", None}:
        values = sorted(v for k, v in rows if k == g and v is not None)
        n = len(values)
        for p in (0.25, 0.5, 0.75):
            v = got[g][prob_label(p)]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(i - p * n) <= 0.01 * n + 1 for i in positions), (g, p, v)


def test_fare_fit_matches_least_squares(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(500):
        miles = D(rnd.randint(10, 3000)) / 100
        minutes = D(rnd.randint(100, 9000)) / 100
        total = (D("3.00") + D("2.5") * miles + D("0.4") * minutes + D(rnd.randint(-300, 300)) / 100).quantize(D("0.01"))
        rows.append((miles, minutes, total))
    df = spark.createDataFrame(rows, "distance_miles decimal(10,2), duration_minutes decimal(10,2), total_amount decimal(10,2)")
    fit = fare_plausibility_model(df).first()
    x = np.array([[1.0, float(a), float(b)] for a, b, _ in rows])
    y = np.array([float(t) for _, _, t in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert fit["trips"] == 500
    for got, want in zip([fit["intercept"], fit["per_mile"], fit["per_minute"], fit["r2"]], [*coef, r2]):
        assert got == pytest.approx(want, rel=1e-9)


def test_fare_fit_not_unique(spark):
    collinear = [(D(i), D(2 * i), D(5 * i + 1)) for i in range(1, 10)]
    schema = "distance_miles decimal(10,2), duration_minutes decimal(10,2), total_amount decimal(10,2)"
    r = fare_plausibility_model(spark.createDataFrame(collinear, schema)).first()
    assert r["trips"] == 9 and r["intercept"] is None and r["r2"] is None
    r = fare_plausibility_model(spark.createDataFrame(collinear[:2], schema)).first()
    assert r["trips"] == 2 and r["per_mile"] is None


def _within_rank_error(values, v, p):
    n = len(values)
    return any(abs(i + 1 - p * n) <= 0.01 * n + 1 for i, x in enumerate(values) if x == v)


@pytest.mark.parametrize("query, key, probs", [
    ("approx_daily_median_distance", "date", {"median_miles": 0.5}),
    ("approx_monthly_quartiles", "source_file", {"q1_miles": 0.25, "median_miles": 0.5, "q3_miles": 0.75}),
])
def test_approximate_reports_on_the_trip_table(spark, data_root, query, key, probs):
    import os

    from tripmart.plans import questions
    from tripmart.plans.inputs import trusted_trips

    data_dir = os.path.join(data_root, "sf0.01")
    trusted = trusted_trips(spark, data_dir)
    group = "start_date" if key == "date" else key
    values = {}
    for r in trusted.select(group, "distance_miles").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in getattr(questions, query)(spark, data_dir).collect():
        vs = sorted(values[r[key]])
        assert r["trips"] == len(vs)
        for col, p in probs.items():
            assert _within_rank_error(vs, r[col], p), (r[key], col)
