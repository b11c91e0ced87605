"""Merging the small files that late deliveries leave in the trusted layer.

Only delivered files whose trips lie in too many data files are rewritten. Spark swaps their partitions in when
the write commits, so a failed rewrite leaves the layer as it was. Run it while no load or stream writes to the warehouse.
"""

from __future__ import annotations

from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.warehouse import Warehouse, optimize_layout, read_table, read_trusted, replace_partitions, trusted_order, trusted_schema

#: Size that data files should have.
FILE_BYTES = 128 * 2**20


def stored_files(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per delivered file, its stored trips, the data files that hold them, and their bytes; reads no column of the trips."""
    places = read_table(spark, wh.trusted, trusted_schema(spark)).select("source_file", "_metadata.file_path", "_metadata.file_size")
    by_path = places.groupBy("source_file", "file_path").agg(F.count(F.lit(1)).alias("trips"), F.first("file_size").alias("bytes"))
    return by_path.groupBy("source_file").agg(F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact_trusted(spark: SparkSession, wh: Warehouse, file_bytes: int = FILE_BYTES, database: str = "tripmart") -> DataFrame:
    """Rewrite scattered trips in files of about ``file_bytes``, refresh statistics, and return what changed.

    A delivered file counts as scattered if its data files are less than half that size on average; what was just
    rewritten isn't, so a second run leaves it alone. Larger ones are cut by day of the month. Within a data file trips
    have the order that loads give them. Returns source_file, trips, files_before and files_after; no rows for an empty layer.
    """
    before = {r["source_file"]: r for r in stored_files(spark, wh).collect()}  # a row per delivered file
    pieces = {name: max(1, r["bytes"] // file_bytes) for name, r in before.items() if r["files"] > 1 and 2 * r["bytes"] < r["files"] * file_bytes}
    if pieces:
        # Every piece gets a task of its own; dealt by hash, several would meet in one.
        firsts = dict(zip(pieces, accumulate(pieces.values(), initial=0)))
        count, first = (F.create_map(*map(F.lit, chain.from_iterable(of.items())))[F.col("source_file")] for of in (pieces, firsts))
        piece = first + F.floor((F.dayofmonth("start_date") - 1) * count / 31)
        scattered = read_trusted(spark, wh).where(F.col("source_file").isin(list(pieces)))
        replace_partitions(scattered.repartitionById(sum(pieces.values()), piece.cast("int")), wh.trusted, sort_within=trusted_order())
    optimize_layout(spark, wh, database)
    after = {r["source_file"]: r for r in stored_files(spark, wh).collect()}
    rows = [(name, r["trips"], before[name]["files"], r["files"]) for name, r in sorted(after.items())]
    return spark.createDataFrame(rows, "source_file string, trips long, files_before long, files_after long")
