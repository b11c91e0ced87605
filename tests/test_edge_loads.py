"""Amounts too large to store, loads that trust or reject every row, and the exact speed limit."""

import pytest
from pyspark.errors import PySparkException

from tests.helpers import trip, trip_table, write_table
from tripmart.plans import questions, stored

GOOD = ("2022-06-17T10:00:00", "2022-06-17T10:20:00")


def stored_trips(spark, scratch, rows):
    write_table(trip_table(spark, rows), scratch, "trip_records")
    return scratch


@pytest.mark.parametrize(
    "report", [stored.daily_series, stored.longest_trips, questions.zone_pair_volume, questions.longest_by_distance]
)
def test_reports_fail_on_an_amount_that_does_not_fit(spark, scratch, report):
    folder = stored_trips(spark, scratch, [trip(*GOOD, 3.0, 20.0), trip(*GOOD, 4.0, 150_000_000.0)])
    with pytest.raises(PySparkException, match="does not fit"):
        report(spark, folder).collect()


def test_nothing_trusted(spark, scratch):
    folder = stored_trips(spark, scratch, [trip(*GOOD, 0.0, 20.0)])
    assert stored.trusted_rows(spark, folder).count() == 0
    assert stored.discarded_rows(spark, folder).count() == 1


def test_nothing_discarded(spark, scratch):
    folder = stored_trips(spark, scratch, [trip(*GOOD, 3.0, 20.0)])
    assert stored.trusted_rows(spark, folder).count() == 1
    assert stored.discarded_rows(spark, folder).count() == 0


def test_speed_limit_counts_every_digit(spark, scratch):
    ride = ("2022-06-17T10:00:00", "2022-06-17T10:08:33")
    folder = stored_trips(spark, scratch, [trip(*ride, 14.25, 20.0), trip(*ride, 14.250000000000002, 20.0)])
    assert questions.total_trips(spark, folder).first()[0] == 1
