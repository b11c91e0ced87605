"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change is the difference of two states: the new rows count positively, the old ones negatively.
An insert has only new rows, a delete only old ones, a revision both. Each batch of changes is
summed to one row per group and committed once under its own name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.packing import encode_text, load_encoding
from tripmart.llm.tables import map_batches

GROUP = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, ranks_file: bytes, tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every document; a null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        for batch in batches:
            counts = [len(encode_text(encoding, text.as_py() or "")) for text in batch.column("text")]
            columns = [*(batch.column(name) for name in ("doc_id", "source", "lang")), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "lang", "tokens"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    counted = map_batches(docs, run, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(tokenizer))


def changes(new: DataFrame | None = None, old: DataFrame | None = None) -> DataFrame:
    """Signed sums per group that lead from the old counted rows to the new ones."""
    signed = [rows.select(*GROUP, F.lit(sign).alias("sign"), "tokens") for rows, sign in ((new, 1), (old, -1)) if rows is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens")
    )


class TokenLedger:
    """Committed batches of changes in one folder, which needs a file system with atomic renames.

    A batch is written aside and moved into place whole, so a lost job leaves nothing behind that
    counts, and a batch that is sent again changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _path(self, name: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        return path, path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def commit(self, batch: str, batch_changes: DataFrame) -> bool:
        """Add a batch from ``changes``; False if one of this name is already there."""
        name = quote(batch, safe="")
        target, files = self._path(f"batches/{name}")
        if files.exists(target):
            return False
        attempt = uuid.uuid4().hex
        pending, _ = self._path(f"pending/{attempt}")
        batch_changes.write.parquet(pending.toString())
        files.mkdirs(target.getParent())
        moved = files.rename(pending, target)
        # If another writer was first, the folder went inside that writer's, where totals() doesn't look.
        return moved and not files.exists(self._path(f"batches/{name}/{attempt}")[0])

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that has any left."""
        batches, files = self._path("batches")
        if not files.exists(batches):
            return self._spark.createDataFrame([], TOTALS_SCHEMA)
        rows = self._spark.read.schema(TOTALS_SCHEMA).parquet(f"{self._folder}/batches/*/part-*")
        sums = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
