"""Streaming appends of arriving trip rows to the raw and trusted layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.operators.trusted import to_trusted
from tripmart.plans.file_numbers import file_numbers
from tripmart.schema import SOURCE_TABLE_SCHEMA
from tripmart.sources.conform import to_raw
from tripmart.sources.trips import number_by_spans, row_spans

BATCH = "ingest_batch"
# Per-file row counters of a streamed table live beside its data, in a folder readers skip.
OFFSETS_FOLDER = "_row_offsets"
NUMBERS_FOLDER = "_file_numbers"


def trip_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip rows arriving as Parquet files in ``folder``, with each file's path and row index."""
    reader = spark.readStream.schema(SOURCE_TABLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def counters_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{OFFSETS_FOLDER}/batch={batch_id}"


def number_in_stream(batch: DataFrame, table_path: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Give each row of a micro-batch ``source_row``, continuing its file's numbering.

    Returns the numbered rows and the next free position of every file so
    far, to record once the batch's rows are written.  A replayed batch reads
    the record of the batch before it, so it numbers its rows exactly as before.
    """
    spans = row_spans(batch)
    if batch_id > 0:
        recorded = batch.sparkSession.read.schema("source_file string, next_row long").parquet(counters_path(table_path, batch_id - 1))
        # Earlier rows count as one more physical file, the first by name.
        spans = spans.unionByName(recorded.select("source_file", F.lit("").alias("_file"), F.col("next_row").alias("_span")))
    return number_by_spans(batch, spans), spans.groupBy("source_file").agg(F.sum("_span").alias("next_row"))


def record_offsets(counters: DataFrame, table_path: str, batch_id: int) -> None:
    counters.write.mode("overwrite").parquet(counters_path(table_path, batch_id))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``ingest_batch=batch_id`` partitions, replacing a replay."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file", BATCH)
        .parquet(path)
    )


def raw_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        numbered, counters = number_in_stream(batch, path, batch_id)
        append_batch(to_raw(numbered), path, batch_id)
        record_offsets(counters, path, batch_id)

    return write


def trusted_batch_writer(path: str, cfg: RuleConfig, numbers_path: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        numbered, counters = number_in_stream(batch, path, batch_id)
        files = [r["source_file"] for r in counters.select("source_file").collect()]
        numbers = file_numbers(batch.sparkSession, numbers_path or f"{path}/{NUMBERS_FOLDER}", files)
        append_batch(to_trusted(to_raw(numbered), cfg, with_ids=True, numbers=numbers), path, batch_id)
        record_offsets(counters, path, batch_id)

    return write


def start_append(
    stream: DataFrame,
    writer,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    w = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_raw_ingest(stream: DataFrame, raw_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving rows to the raw layer, exactly once."""
    return start_append(stream, raw_batch_writer(raw_path), checkpoint, "raw_ingest", available_now)


def start_trusted_ingest(
    stream: DataFrame,
    trusted_path: str,
    checkpoint: str,
    cfg: RuleConfig = DEFAULT_RULES,
    available_now: bool = True,
    numbers_path: str | None = None,
) -> StreamingQuery:
    """Clean arriving rows and append the trusted trips, exactly once, with unique keys.

    The files' numbers are stored at ``numbers_path``, by default beside the trips.
    """
    return start_append(stream, trusted_batch_writer(trusted_path, cfg, numbers_path), checkpoint, "trusted_ingest", available_now)
