"""Laws that tie the reports together, checked on the delivered tables."""

import os

import pytest
from pyspark.sql import functions as F

from tripmart.operators import cleaning, reports
from tripmart.operators.stats import distance_summary
from tripmart.plans.inputs import raw_rows, trusted_trips


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_raw_is_trusted_plus_discarded_per_file(spark, data_dir):
    raw = raw_rows(spark, data_dir)
    counts = {r["source_file"]: (r["raw_rows"], r["trusted_rows"]) for r in reports.counts_by_file(raw).collect()}
    discarded = {
        r["source_file"]: r["n"]
        for r in cleaning.discards_by_rule(raw).groupBy("source_file").agg(F.sum("discarded").alias("n")).collect()
    }
    for f, (raw_n, trusted_n) in counts.items():
        assert raw_n == trusted_n + discarded.get(f, 0)


def test_day_reports_sum_to_the_total(spark, data_dir):
    trusted = trusted_trips(spark, data_dir)
    total = reports.total_trips(trusted).first()["trips"]
    assert reports.daily_series(trusted).agg(F.sum("trips")).first()[0] == total
    days = reports.day_activity_all_days(trusted)
    sums = days.agg(F.sum("started"), F.sum("ended")).first()
    assert (sums[0], sums[1]) == (total, total)
    assert days.filter(F.col("started_and_ended") > F.least("started", "ended")).count() == 0


def test_quartiles_are_ordered(spark, data_dir):
    stats = distance_summary(trusted_trips(spark, data_dir), groups=["source_file"], with_km=False)
    bad = stats.filter(
        (F.col("min_miles") > F.col("q1_miles"))
        | (F.col("q1_miles") > F.col("median_miles"))
        | (F.col("median_miles") > F.col("q3_miles"))
        | (F.col("q3_miles") > F.col("max_miles"))
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    def snapshot():
        trusted = trusted_trips(spark, data_dir)
        return (
            sorted(reports.daily_series(trusted).collect()),
            distance_summary(trusted).first(),
            sorted(cleaning.discards_by_rule(raw_rows(spark, data_dir)).collect()),
        )

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == in_new_york
