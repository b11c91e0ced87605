"""Refined tables merged from partial results per file equal those made from all trips."""

import os

import pytest
from pyspark.sql import functions as F

from tripmart.plans import loads
from tripmart.plans.partials import changed_files, merged_reports, refresh_refined
from tripmart.plans.stored import built_layers
from tripmart.plans.warehouse import Warehouse, read_raw, read_trusted
from tripmart.sources.trips import read_trip_table
from tests.helpers import trip_table


def rows_of(tables):
    return {name: sorted(map(str, df.drop("computed_at").collect())) for name, df in tables.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_reports_equal_those_from_all_trips(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    wh = built_layers(spark, data_dir, "partial")
    files = sorted(r[0] for r in read_raw(spark, wh).select("source_file").distinct().collect())
    assert refresh_refined(spark, wh) == files and changed_files(spark, wh) == {}
    merged, whole = merged_reports(spark, wh), loads.refined_tables(spark, wh)
    assert rows_of(merged) == rows_of(whole)
    assert {n: df.schema.simpleString() for n, df in merged.items()} == {n: df.schema.simpleString() for n, df in whole.items()}


def test_a_reload_reads_only_its_own_files_again(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    wh = built_layers(spark, data_dir, "partial")
    refresh_refined(spark, wh)
    refreshed = []
    monkeypatch.setattr(loads, "refresh_refined", lambda *args: refreshed.append(refresh_refined(*args)))
    corrected = read_trip_table(spark, f"{data_dir}/trip_redeliveries.parquet")
    files = loads.reload_files(spark, corrected, wh, register=False)
    assert refreshed == [files] and len(files) == 2
    stored = {name: spark.read.parquet(wh.refined(name)) for name in loads.refined_tables(spark, wh)}
    assert rows_of(stored) == rows_of(loads.refined_tables(spark, wh))
    assert stored["daily_series"].agg(F.sum("trips")).first()[0] == read_trusted(spark, wh).count()


def test_reports_of_empty_layers(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    loads.load_raw(spark, trip_table(spark, []), wh, whole_table=True)
    loads.load_trusted(spark, wh, [], whole_table=True)
    assert refresh_refined(spark, wh) == [] and refresh_refined(spark, wh) == []
    assert rows_of(merged_reports(spark, wh)) == rows_of(loads.refined_tables(spark, wh))
