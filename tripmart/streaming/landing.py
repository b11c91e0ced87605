"""Watching the landing folder: stage each new object and load its trips into raw, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources import landing
from tripmart.sources.conform import to_raw
from tripmart.streaming.ingest import BATCH, append_batch


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


OBJECT_ROWS_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"


def landing_object_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New landing objects arriving as rows (path, modified_at, length, content) in Parquet files.

    Unlike a folder watch this also sees empty objects, which Spark's file
    scan skips.
    """
    reader = spark.readStream.schema(OBJECT_ROWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select("path", "content")


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """New objects written into ``folder`` (any name) as (path, content).

    Spark's file scan skips zero-length files, so an empty download never
    shows up here; use :func:`landing_object_stream` where empty objects must
    be reported.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select("path", "content")


def relative_path(path, root: str):
    """``path`` relative to ``root``'s parent folder, e.g. ``landing/<name>``."""
    parent = root.rstrip("/").rsplit("/", 1)[0]
    local = parent.split(":", 1)[1].lstrip("/") if ":" in parent else parent.lstrip("/")
    return F.regexp_replace(path, r"^[a-z]+:/*" + local.replace(".", r"\.") + "/", "")


def landing_batch_writer(
    staged: DataFrame, staging: str, raw_path: str, results_path: str, watched: str
):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = relative_path(F.col("path"), watched) if watched else F.col("path")
        objects = batch.select(path.alias("path"), "content")
        actions_path = f"{results_path}/_actions/{BATCH}={batch_id}"
        landing.stage_files(objects, staged, staging).write.mode("overwrite").parquet(actions_path)
        actions = batch.sparkSession.read.parquet(actions_path)
        usable = objects.join(
            actions.filter(F.col("action").isin("unwrapped", "copied")).select("path"), "path", "left_semi"
        )
        append_batch(to_raw(landing.landing_rows(usable)), raw_path, batch_id)
        loaded = landing.row_counts(usable)
        result = actions.join(loaded, "path", "left").select(
            "path",
            "action",
            F.when(F.col("action").isin("unwrapped", "copied"), F.coalesce("raw_rows", F.lit(0)))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("raw_rows"),
        )
        (
            result.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(results_path)
        )

    return write


def start_landing_ingest(
    stream: DataFrame,
    staged: DataFrame,
    watched: str | None,
    staging: str,
    raw_path: str,
    results_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage and load each new landing object exactly once; per-object results at ``results_path``."""
    writer = landing_batch_writer(staged, staging, raw_path, results_path, watched)
    w = stream.writeStream.queryName("landing_ingest").option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
