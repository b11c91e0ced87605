"""Constraint checks run before publishing: required columns and unique keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schema import TRUSTED_REQUIRED


class ConstraintViolation(RuntimeError):
    """Raised when a layer breaks a constraint; nothing downstream is published."""


def not_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], columns, "_col", "violations").select(
        F.concat(F.lit("not_null:"), F.col("_col")).alias("constraint"), F.col("violations").cast("long")
    )


def unique_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first of each repeated key value, as one count.

    The per-key counts are combined map-side before the shuffle; only keys
    are moved.
    """
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(f"unique:{key}").alias("constraint"), "violations"
    )


def check_constraints(trusted: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per constraint with its violation count (all zero on correct layers)."""
    return (
        not_null_violations(trusted, TRUSTED_REQUIRED)
        .unionByName(unique_violations(trusted, "trip_id"))
        .unionByName(unique_violations(daily, "date"))
    )


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`ConstraintViolation` when any count is positive; return the counts."""
    rows = report.collect()
    bad = [f"{r['constraint']}={r['violations']}" for r in rows if r["violations"]]
    if bad:
        raise ConstraintViolation("constraint violations: " + ", ".join(bad))
    return report.sparkSession.createDataFrame(rows, report.schema)
