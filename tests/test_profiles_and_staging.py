"""Column statistics and landing staging against direct computations.

The landing objects here are made up for the test: a small Parquet file,
its gzip, a cut-off gzip and an HTML error page.
"""

import gzip
import io
import os
from datetime import date, datetime
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq

import pytest

from tests.helpers import trip, trip_table
from tripmart.operators import profiling
from tripmart.operators.profiling import column_stats


def test_column_stats_match_direct_computation(spark):
    rows = [
        (D("1.50"), date(2022, 1, 2), datetime(2022, 1, 2, 3, 4, 5), "b", 3),
        (D("10.00"), date(2021, 12, 31), datetime(2021, 12, 31, 23, 59, 59), "a", None),
        (D("1.50"), None, datetime(2022, 1, 2, 3, 4, 5), "B", 3),
        (None, date(2022, 1, 2), None, None, -7),
    ]
    df = spark.createDataFrame(rows, "m decimal(10,2), d date, t timestamp_ntz, s string, i short")
    got = {r["column_name"]: r for r in column_stats(df).collect()}
    assert (got["m"]["nulls"], got["m"]["distinct_values"], got["m"]["min_value"], got["m"]["max_value"]) == (
        1, 2, "1.50", "10.00")
    assert (got["d"]["min_value"], got["d"]["max_value"], got["d"]["distinct_values"]) == ("2021-12-31", "2022-01-02", 2)
    assert (got["t"]["min_value"], got["t"]["max_value"]) == ("2021-12-31 23:59:59", "2022-01-02 03:04:05")
    assert (got["s"]["min_value"], got["s"]["max_value"], got["s"]["distinct_values"]) == ("B", "b", 3)
    assert (got["i"]["min_value"], got["i"]["max_value"], got["i"]["nulls"]) == ("-7", "3", 1)
    assert all(r["rows"] == 4 for r in got.values())


@pytest.mark.parametrize("words", [profiling.REPEAT_WORDS, 1])
def test_repeated_rows_are_found_without_shuffling_the_others(spark, monkeypatch, words):
    monkeypatch.setattr(profiling, "REPEAT_WORDS", words)
    rows = [trip("2022-06-01 10:00:00", "2022-06-01 10:20:00", float(i), total) for i in range(200) for total in [None, 3.0, float("nan")][: i % 3 + 1]]
    again = [r for i, r in enumerate(rows) for _ in range(2 * (i % 9 == 0))]
    zeros = [trip("2022-06-02 10:00:00", None, zero, 1.0) for zero in (0.0, -0.0)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the repeated rows were too many to broadcast
    try:
        found = profiling.repeated_raw_rows(trip_table(spark, rows + again + zeros))
        copies = sorted(r["copies"] for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert copies == [2] + [3] * (len(again) // 2)
    assert "SortMergeJoin" not in plan
