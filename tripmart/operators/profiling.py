"""Delivery quality profiles: missing values, repeats, misfiled rows, column stats."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schema import RAW_DATA_NAMES, SOURCE_NAMES
from tripmart.sources.trips import MONTH_IN_NAME

#: 64-bit words of the table that marks repeated rows by hash.
REPEAT_WORDS = 2**19


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per source file and raw data column: the file's rows and that column's NULLs.

    One aggregation counts every column at once; the wide row per file is
    then unpivoted, so the data is read a single time.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in RAW_DATA_NAMES
    ]
    wide = raw.groupBy("source_file").agg(*aggs)
    return wide.unpivot(["source_file", "rows"], RAW_DATA_NAMES, "column_name", "nulls").select(
        "source_file", "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long")
    )


def canonical(c: Column, dtype: T.DataType) -> Column:
    """A value as grouping sees it: every NaN alike and -0.0 equal to 0.0."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def repeated_raw_rows(source: DataFrame) -> DataFrame:
    """Distinct source rows (all 20 columns) that occur more than once, with their copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  Two
    phases keep the shuffle small: first only a 64-bit hash of each
    (canonicalised) row is counted, then the exact grouping runs over the
    rows whose hash may occur more than once.  Repeated hashes are a bit each
    in a table of fixed size that goes to every task, so no other row is
    shuffled however many there are.  A shared bit or hash only adds
    candidates, which the exact grouping separates again.
    """
    cols = SOURCE_NAMES + ["source_file"]
    types = {f.name: f.dataType for f in source.schema.fields}
    row_hash = F.xxhash64(*[canonical(F.col(c), types[c]) for c in cols]).alias("_h")
    hashed = source.select(*cols, row_hash)
    word, bit = F.pmod("_h", F.lit(REPEAT_WORDS)), F.shiftrightunsigned("_h", 58).cast("int")
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    marks = repeated.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    marks = marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    candidates = hashed.join(F.broadcast(marks), word == F.col("_word")).filter(F.getbit("_bits", bit) == 1)
    return (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def misfiled_trips(source: DataFrame) -> DataFrame:
    """Rows whose start month differs from the month their file name carries."""
    file_month = F.regexp_extract(F.col("source_file"), MONTH_IN_NAME.pattern, 0)
    start_month = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM")
    rows = source.filter(F.col("tpep_pickup_datetime").isNotNull()).select(
        "source_file", file_month.alias("_file_month"), start_month.alias("start_month")
    )
    return (
        rows.filter(F.col("_file_month") != F.col("start_month"))
        .groupBy("source_file", "start_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")  # decimals keep their scale as text, e.g. 12.30
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring(c.cast("string"), 1, 19)  # date_format would shift times that the session's zone skips
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-null values, min and max as text.

    Each column is summarised by its own single-column aggregate and the
    results are stacked, so every branch reads one column and shuffles only
    that column's distinct values (a combined aggregate would instead copy
    every row once per column).  Min and max compare in the column's own
    type and are turned into text afterwards.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns or [f.name for f in df.schema.fields]
    parts = []
    for c in names:
        col = F.col(c)
        summary = df.select(col).agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(col.isNull()).cast("long").alias("nulls"),
            F.count_distinct(col).cast("long").alias("distinct_values"),
            F.min(col).alias("_lo"),
            F.max(col).alias("_hi"),
        )
        parts.append(
            summary.select(
                F.lit(c).alias("column_name"),
                "rows",
                "nulls",
                "distinct_values",
                as_text(F.col("_lo"), types[c]).alias("min_value"),
                as_text(F.col("_hi"), types[c]).alias("max_value"),
            )
        )
    return functools.reduce(DataFrame.unionByName, parts)
