"""The data dictionary and required columns, on trips made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from tripmart.descriptions import DESCRIPTIONS, REQUIRED
from tripmart.operators.constraints import ConstraintViolation
from tripmart.plans import loads
from tripmart.plans.dictionary import data_dictionary
from tripmart.plans.warehouse import Warehouse, exists
from tripmart.schema import RAW_NAMES, TRUSTED_NAMES
from tests.helpers import trip, trip_table


def test_every_column_is_described_and_counted(spark, scratch):
    rows = [trip("2022-03-10 10:00:00", "2022-03-10 10:20:00", 3.0, 20.0, tip_amount=float("nan") if i else 1.0) for i in range(3)]
    database = f"test_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(f"{scratch}/wh")
    loads.full_rebuild(spark, trip_table(spark, rows), wh, database=database)
    found = {(r["table_name"], r["column_name"]): r for r in data_dictionary(spark, database).collect()}
    assert {name for table, name in found if table == "raw"} == set(RAW_NAMES)
    assert {name for table, name in found if table == "trusted"} == set(TRUSTED_NAMES)
    assert {table for table, _ in found} == set(DESCRIPTIONS)
    assert all(r["description"] == DESCRIPTIONS[table][name] for (table, name), r in found.items())
    assert {key for key, r in found.items() if r["required"]} == {(table, name) for table, names in REQUIRED.items() for name in names}
    assert all(r["nulls"] == 0 for r in found.values() if r["required"])
    assert [(found[t, "tip_amount"]["rows"], found[t, "tip_amount"]["nulls"]) for t in ("raw", "trusted")] == [(3, 2), (3, 2)]
    assert found["longest_trips", "criterion"]["rows"] == 2
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {database}.daily_series").collect()}
    assert "1 rows" in detail["Statistics"]


def test_columns_of_empty_tables_are_listed(spark, scratch):
    database = f"test_{uuid.uuid4().hex[:8]}"
    loads.full_rebuild(spark, trip_table(spark, []), Warehouse(f"{scratch}/wh"), database=database)
    found = data_dictionary(spark, database).collect()
    assert len(found) == sum(len(columns) for columns in DESCRIPTIONS.values()) - 1  # the row's place serves storage
    assert {r["rows"] for r in found if r["table_name"] in ("raw", "trusted", "longest_trips")} == {0}


def test_a_row_without_file_stops_the_run(spark, scratch):
    wh = Warehouse(f"{scratch}/wh")
    rows = trip_table(spark, [trip("2022-03-10 10:00:00", "2022-03-10 10:20:00", 3.0, 20.0) for _ in range(3)])
    broken = rows.withColumn("source_file", F.when(F.col("source_row") > 0, F.col("source_file")))
    with pytest.raises(ConstraintViolation, match="source_file=1"):
        loads.full_rebuild(spark, broken, wh)
    assert not exists(spark, wh.refined("daily_series"))
