"""Rows on both sides of every plausibility rule, with exact expected values.

The trips are made up for the test; each sits exactly on, or just past, the
edge of one rule or one rounding step.
"""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tripmart.operators import cleaning, reports
from tripmart.operators.stats import distance_summary
from tripmart.operators.trusted import to_trusted
from tripmart.sources.conform import to_raw
from tests.helpers import trip, trip_table

BOUNDARY = [
    ("2022-06-17 10:00:00", "2022-06-17 10:15:00", 2.5, 14.3),
    ("2022-06-16 23:50:00", "2022-06-17 00:10:00", 4.0, 20.0),
    ("2022-06-17 23:55:00", "2022-06-18 00:05:00", 1.005, 9.995),
    ("2022-01-01 00:00:00", "2022-01-01 00:01:00", 0.004, 0.0),
    ("2022-12-31 23:59:59", "2023-01-01 23:59:59", 10.0, 50.0),
    ("2022-02-01 00:00:00", "2022-02-01 10:00:00", 1000.0, 2500.0),
    ("2022-03-13 01:30:00", "2022-03-13 03:30:00", 150.0, 400.0),
    (None, "2022-05-01 10:00:00", 1.0, 5.0),
    ("2022-05-01 10:00:00", None, 1.0, 5.0),
    ("2022-05-01 10:00:00", "2022-05-01 10:00:00", 1.0, 5.0),
    ("2022-05-01 10:00:00", "2022-05-01 09:00:00", 1.0, 5.0),
    ("2021-12-31 23:59:59", "2022-01-01 00:10:00", 1.0, 5.0),
    ("2023-01-01 00:00:00", "2023-01-01 00:10:00", 1.0, 5.0),
    ("2022-05-01 10:00:00", "2022-05-01 10:10:00", 0.0, 5.0),
    ("2022-05-01 10:00:00", "2022-05-01 10:10:00", None, 5.0),
    ("2022-05-01 00:00:00", "2022-05-01 20:00:00", 1000.01, 5.0),
    ("2022-05-01 10:00:00", "2022-05-01 10:00:59", 0.1, 5.0),
    ("2022-05-01 10:00:00", "2022-05-02 10:00:01", 1.0, 5.0),
    ("2022-05-01 10:00:00", "2022-05-01 10:10:00", 1.0, -0.01),
    ("2022-05-01 10:00:00", "2022-05-01 10:10:00", 1.0, None),
    ("2022-05-01 10:00:00", "2022-05-01 11:00:00", 100.01, 5.0),
]
KEPT = {
    1: ("2.50", "4.02", "15.00"),
    2: ("4.00", "6.44", "20.00"),
    3: ("1.01", "1.62", "10.00"),
    4: ("0.00", "0.01", "1.00"),
    5: ("10.00", "16.09", "1440.00"),
    6: ("1000.00", "1609.34", "600.00"),
    7: ("150.00", "241.40", "120.00"),
}
FIRST_RULE = {8: 1, 9: 1, 10: 2, 11: 2, 12: 3, 13: 3, 14: 4, 15: 4, 16: 5, 17: 6, 18: 6, 19: 7, 20: 7, 21: 8}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [trip(*r, RatecodeID=float(i)) for i, r in enumerate(BOUNDARY, start=1)]
    return to_raw(trip_table(spark, rows)).cache()


@pytest.fixture(scope="module")
def trusted(raw):
    return to_trusted(raw).cache()


def test_kept_rows_and_derived_measures(trusted):
    got = {
        int(r["rate_code_id"]): (str(r["distance_miles"]), str(r["distance_km"]), str(r["duration_minutes"]))
        for r in trusted.collect()
    }
    assert got == KEPT


def test_first_failed_rule(raw):
    got = {int(r["rate_code_id"]): r["first_rule"] for r in cleaning.discarded_rows(raw).collect()}
    assert got == FIRST_RULE


def test_total_rounds_half_up(trusted):
    row = trusted.filter(F.col("rate_code_id") == 3).first()
    assert row["total_amount"] == D("10.00")


def test_volume_summary(raw, trusted):
    r = reports.volume_summary(raw, trusted).first()
    assert (r["raw_rows"], r["trusted_rows"], r["discarded_rows"], r["discarded_pct"]) == (21, 7, 14, D("66.6667"))
    assert reports.volume_summary_from_raw(raw).first()["discarded_pct"] == D("66.6667")


def test_day_activity(trusted):
    r = reports.day_activity(trusted, date(2022, 6, 17)).first()
    assert (r["started"], r["ended"], r["started_and_ended"]) == (2, 2, 1)


def test_longest(trusted):
    rows = {r["criterion"]: r for r in reports.longest_trips(trusted).collect()}
    assert rows["distance"]["distance_miles"] == D("1000.00")
    assert rows["duration"]["duration_minutes"] == D("1440.00")


def test_distance_statistics(trusted):
    r = distance_summary(trusted).first()
    assert r["trips"] == 7
    assert (r["mean_miles"], r["stddev_miles"], r["min_miles"]) == (D("166.7871"), D("371.4605"), D("0.00"))
    assert (r["q1_miles"], r["median_miles"], r["q3_miles"], r["max_miles"]) == (
        D("1.7550"), D("4.0000"), D("80.0000"), D("1000.00"))
    assert (r["mean_km"], r["stddev_km"], r["min_km"], r["max_km"]) == (
        D("268.4171"), D("597.8063"), D("0.01"), D("1609.34"))


def test_daily_series(trusted):
    rows = {r["date"]: r for r in reports.daily_series(trusted).collect()}
    assert len(rows) == 6
    d = rows[date(2022, 6, 17)]
    assert (d["trips"], d["mean_distance_miles"], d["total_distance_miles"]) == (2, D("1.7550"), D("3.51"))
    assert (d["mean_duration_minutes"], d["revenue"]) == (D("12.50"), D("24.30"))


def test_ids_unique_and_derived_from_file_month(trusted):
    ids = [r["trip_id"] for r in trusted.collect()]
    assert len(set(ids)) == len(ids)
    assert all(i // 10**12 == 202206 for i in ids)
