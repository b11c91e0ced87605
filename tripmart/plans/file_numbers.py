"""A number for each delivered file, from which its trips get a key range of their own.

The numbers are stored beside the layers. A file that is delivered again keeps its number, and with it the keys of
rows that kept their places. Loads that add files to one warehouse must not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "source_file string, file_number long"


def file_numbers(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    """(source_file, file_number) of all files numbered so far, after numbering those of ``files`` that are new."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)
    known = {r["source_file"]: r["file_number"] for r in spark.read.schema(SCHEMA).parquet(path).collect()} if exists else {}
    new = sorted(set(files) - set(known))
    if new or not exists:
        rows = [(name, number) for number, name in enumerate(new, max(known.values(), default=0) + 1)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)
