"""Appending trips that arrive late to a loaded warehouse, as a stream, without replacing anything.

Streamed rows lie in the same tables and partitions as loaded ones, so batch reads and reloads see no difference. Each
micro-batch is first written aside, layer by layer, and then moved into place file by file. What is written
stays written and what is moved is gone from there, so a batch that is sent again goes on where it stopped. This needs
a file system with atomic renames, and one stream or load at a time for a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.operators import cleaning
from tripmart.operators.trusted import to_trusted
from tripmart.plans.file_numbers import file_numbers
from tripmart.plans.warehouse import Warehouse, exists, read_raw, read_trusted
from tripmart.schema import RAW_SCHEMA
from tripmart.sources.conform import to_raw
from tripmart.sources.trips import number_by_spans, row_spans
from tripmart.streaming.ingest import start_append

APPENDED = "source_file string, raw_rows long, trusted_rows long"


def _numbered(batch: DataFrame, wh: Warehouse) -> DataFrame:
    """The rows with places that follow those of their file's stored rows."""
    spark, spans = batch.sparkSession, row_spans(batch)
    if exists(spark, wh.raw):
        files = [r["source_file"] for r in spans.select("source_file").distinct().collect()]
        stored = read_raw(spark, wh, files).groupBy("source_file").agg((F.max("source_row") + 1).alias("_span"))
        spans = spans.unionByName(stored.withColumn("_file", F.lit("")))  # as if in one more file, the first by name
    return number_by_spans(batch, spans)


def _move(spark: SparkSession, aside: str, table: str, prefix: str) -> None:
    """Move each data file to its partition of the table, under a name of its own."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    source = hadoop.Path(aside)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = fs.listFiles(source, True), []
    while found.hasNext():
        files.append(found.next().getPath())
    for file in files:
        if file.getName().endswith(".parquet"):
            folder = hadoop.Path(f"{table}/{file.getParent().getName()}")
            fs.mkdirs(folder)
            if not fs.rename(file, hadoop.Path(folder, f"{prefix}-{file.getName()}")):
                raise OSError(f"{file} can't be moved to {folder}")


def late_batch_writer(wh: Warehouse, name: str, cfg: RuleConfig = DEFAULT_RULES):
    """A function that appends the numbered batches it is given; also for batches that come without a stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        aside = wh.path("loads", f"{name}/batch={batch_id}")

        def once(part: str, rows, by_file: bool = True) -> None:
            """Write ``rows()`` unless an earlier attempt did."""
            if not exists(spark, f"{aside}/{part}/_SUCCESS"):
                writer = rows().write.mode("overwrite")
                (writer.partitionBy("source_file") if by_file else writer).parquet(f"{aside}/{part}")

        def trusted() -> DataFrame:
            files = [r["source_file"] for r in raw.select("source_file").distinct().collect()]
            return to_trusted(raw, cfg, numbers=file_numbers(spark, wh.file_numbers, files))

        def counts() -> DataFrame:
            passed = cleaning.with_first_rule(raw, cfg).groupBy("source_file")
            return passed.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("first_rule").isNull()).alias("trusted_rows"))

        once("raw", lambda: to_raw(_numbered(batch, wh)))
        raw = spark.read.schema(RAW_SCHEMA).parquet(f"{aside}/raw")
        once("discarded", lambda: cleaning.discarded_rows(raw, cfg))
        once("trusted", trusted)
        once("appended", counts, by_file=False)
        for part, table in (("trusted", wh.trusted), ("discarded", wh.discarded), ("raw", wh.raw)):
            _move(spark, f"{aside}/{part}", table, f"{name}-{batch_id:08d}")

    return write


def start_late_trips(
    stream: DataFrame, wh: Warehouse, checkpoint: str, name: str = "late", cfg: RuleConfig = DEFAULT_RULES, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving row to raw and every trusted trip to trusted, under its own file, exactly once.

    ``stream`` comes from :func:`tripmart.streaming.ingest.trip_stream`. A stream keeps its ``name`` and
    checkpoint over restarts; another stream into the same warehouse needs another name.
    """
    return start_append(stream, late_batch_writer(wh, name, cfg), checkpoint, f"{name}_trips", available_now)


def appended_rows(spark: SparkSession, wh: Warehouse, name: str = "late") -> DataFrame:
    """Rows that the stream appended to raw and trusted for each file, also if they were replaced since."""
    if not exists(spark, wh.path("loads", name)):
        return spark.createDataFrame([], APPENDED)
    rows = spark.read.schema(APPENDED).parquet(wh.path("loads", f"{name}/batch=*/appended"))
    return rows.groupBy("source_file").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("trusted_rows").alias("trusted_rows"))


def files_with_late_trips(spark: SparkSession, wh: Warehouse, name: str = "late") -> DataFrame:
    """Per file, the rows that the stream appended (late_raw, late_trusted) beside those now stored (raw_rows, trusted_rows)."""
    parts = [
        appended_rows(spark, wh, name).select("source_file", F.col("raw_rows").alias("late_raw"), F.col("trusted_rows").alias("late_trusted")),
        read_raw(spark, wh).groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows")),
        read_trusted(spark, wh).groupBy("source_file").agg(F.count(F.lit(1)).alias("trusted_rows")),
    ]
    joined = parts[0].join(parts[1], "source_file", "full").join(parts[2], "source_file", "full")
    return joined.na.fill(0).select("source_file", "late_raw", "late_trusted", "raw_rows", "trusted_rows")
