"""Reading trip deliveries: the combined trip table and one file per month.

Every row keeps the name of the file it was delivered in (``source_file``) and
its position within that file (``source_row``).  Positions come from the
Parquet reader's ``_metadata.row_index``; when one delivered file is spread
over several physical files, each physical file is offset by the row spans
of the physical files before it, so positions stay unique per delivered file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.schema import RAW_DATA_COLUMNS, RAW_RENAMES, SOURCE_NAMES
from tripmart.sources.conform import align_schema

MONTHLY_NAME = "yellow_tripdata_{year:04d}-{month:02d}.parquet"
MONTH_IN_NAME = re.compile(r"(\d{4})-(\d{2})")
# The delivered columns with their raw types, which hold any type a month may deliver.
SOURCE_AS_RAW = [(name, dict(RAW_DATA_COLUMNS)[RAW_RENAMES.get(name, name)]) for name in SOURCE_NAMES]


def monthly_file_name(year: int, month: int) -> str:
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be between 1 and 12, got {month}")
    return MONTHLY_NAME.format(year=int(year), month=int(month))


def read_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its physical file and row index as ``_file`` and ``_row``."""
    df = spark.read.parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def row_spans(df: DataFrame) -> DataFrame:
    """(source_file, _file, _span): the row positions each physical file takes up in each delivered file."""
    return df.groupBy("source_file", "_file").agg((F.max("_row") + 1).alias("_span"))


def number_by_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace ``_file``/``_row`` by ``source_row``: the row index after the spans of the files before.

    The spans are broadcast.  They list the physical files of the scan, which
    Spark's driver holds as a list already.
    """
    before = Window.partitionBy("source_file").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        F.col("source_file").alias("_source"), F.col("_file").alias("_physical"),
        F.coalesce(F.sum("_span").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("source_file").eqNullSafe(F.col("_source")) & (F.col("_file") == F.col("_physical"))
    joined = df.join(F.broadcast(offsets), same)
    return joined.withColumn("source_row", (F.col("_offset") + F.col("_row")).cast("long")).drop(
        "_file", "_row", "_source", "_physical", "_offset"
    )


def number_within_source(df: DataFrame) -> DataFrame:
    """Replace ``_file``/``_row`` by ``source_row``, unique within each ``source_file``."""
    return number_by_spans(df, row_spans(df))


def read_trip_table(spark: SparkSession, path: str, positions: bool = True) -> DataFrame:
    """Read a table of trip rows with a ``source_file`` column.

    With ``positions`` the rows also get ``source_row``; without, only the
    source columns are read, which keeps report scans to the columns they use.
    """
    if not positions:
        return spark.read.parquet(path)
    return number_within_source(read_with_positions(spark, path))


def scan_monthly(
    spark: SparkSession,
    table_path: str,
    year: int = 2022,
    months=range(1, 13),
) -> DataFrame:
    """Rows of the requested monthly files of one year, unchanged.

    A month outside 1-12 is an error before anything is read; a requested
    file with no rows in the table is an error naming it.
    """
    names = [monthly_file_name(year, m) for m in months]
    df = spark.read.parquet(table_path)
    chosen = df.filter(F.col("source_file").isin(names))
    found = {r[0] for r in chosen.select("source_file").distinct().collect()}
    missing = [n for n in names if n not in found]
    if missing:
        raise FileNotFoundError(f"requested monthly file not delivered: {', '.join(missing)}")
    return chosen.select(*SOURCE_NAMES, "source_file")


def scan_monthly_files(
    spark: SparkSession,
    folder: str,
    year: int = 2022,
    months=range(1, 13),
) -> DataFrame:
    """Read one Parquet file per requested month from ``folder`` and union them.

    Each file is conformed on its own (absent columns as NULL, unknown ones
    dropped, types cast) before the union, so files whose column types drift
    still combine.  ``source_row`` is the row's index within its file.
    """
    names = [monthly_file_name(year, m) for m in months]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}"
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        if not jpath.getFileSystem(conf).exists(jpath):
            raise FileNotFoundError(f"monthly file not found: {path}")
        df = spark.read.parquet(path)
        df = df.select(
            "*", F.col("_metadata.row_index").alias("source_row")
        ).withColumn("source_file", F.lit(name))
        parts.append(align_schema(df, columns=SOURCE_AS_RAW, keep=("source_file", "source_row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_month_key(source_file) -> "F.Column":
    """``yyyymm`` parsed from a monthly file name; the job fails on other names."""
    ym = F.regexp_extract(source_file, MONTH_IN_NAME.pattern, 0)
    key = F.regexp_replace(ym, "-", "").cast("long")
    return F.when(ym != "", key).otherwise(
        F.raise_error(F.concat(F.lit("source file name has no YYYY-MM: "), source_file)).cast("long")
    )
