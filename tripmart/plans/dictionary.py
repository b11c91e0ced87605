"""The data dictionary of a warehouse: its tables' columns, what they mean and how complete they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.descriptions import REQUIRED
from tripmart.plans.warehouse import REFINED_DESCRIPTIONS, run_concurrently
from tripmart.schema import RAW_NAMES, TRUSTED_NAMES

SCHEMA = "table_name string, column_name string, required boolean, rows long, nulls long, description string"


def null_counts(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """All rows (under ``""``) and the NULLs of each column, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("0"), *[F.count_if(F.col(f"`{name}`").isNull()).alias(str(i)) for i, name in enumerate(columns, 1)])
    return dict(zip(["", *columns], counts.first()))


def data_dictionary(spark: SparkSession, database: str) -> DataFrame:
    """A row per table and column of the tables registered in ``database``.

    Descriptions are those stored in the catalog, and NULLs are counted in the stored rows. Columns that
    only serve storage aren't listed. See :func:`tripmart.plans.warehouse.register_tables`.
    """
    tables = {"raw": ("raw_trips", RAW_NAMES), "trusted": ("trusted_trips", TRUSTED_NAMES), **{name: (name, None) for name in REFINED_DESCRIPTIONS}}

    def rows_of(table: str, stored: str, names: list[str] | None) -> list[tuple]:
        df = spark.table(f"{database}.{stored}")
        names = names or df.columns
        texts = {field.name: field.metadata.get("comment") for field in df.schema.fields}
        counts = null_counts(df, names)
        return [(table, name, name in REQUIRED.get(table, ()), counts[""], counts[name], texts[name]) for name in names]

    found = run_concurrently([lambda t=table, s=stored, n=names: rows_of(t, s, n) for table, (stored, names) in tables.items()])
    return spark.createDataFrame([row for rows in found for row in rows], SCHEMA)
