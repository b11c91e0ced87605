"""Document fingerprints: every shingle hash below a fixed fraction of the hash range, by default all of them.

A long document keeps more hashes than a short one, so the share of the short one's hashes found in
the long one tells how much of it is contained there. With all hashes this holds for texts of any length;
with a smaller fraction it is an estimate, and short texts may keep no hash that a long one has too. Fingerprints of parts merge into that of
the whole by union.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hashing import shingle_sets
from tripmart.llm.tables import map_batches

SHINGLE_WORDS = 5
KEPT_FRACTION = 1.0

_PAIR_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def sketch(shingles: np.ndarray, fraction: float = KEPT_FRACTION) -> np.ndarray:
    """The hashes under the fraction, from a sorted set; at least the smallest, so that no text is left without."""
    if fraction >= 1:
        return shingles
    return shingles[: max(1, int(np.searchsorted(shingles, np.uint64(fraction * 2**64))))]


def merge(first: np.ndarray, second: np.ndarray, fraction: float = KEPT_FRACTION) -> np.ndarray:
    """The fingerprint of both documents' shingles together."""
    return sketch(np.union1d(first, second), fraction)


def containment(first: np.ndarray, second: np.ndarray) -> float:
    """Share of the smaller document's shingles that the other has, as far as both keep them; two empty ones are alike."""
    smaller = min(len(first), len(second))
    if not smaller:
        return float(len(first) == len(second))
    return len(np.intersect1d(first, second, assume_unique=True)) / smaller


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every text; a null text counts as empty and has an empty fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [encode(sketch(s)) for s in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint string")


def edited_text(text: str, following: str) -> str:
    """The text with its last quarter replaced by as many characters from the start of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _in_ranges(docs: DataFrame) -> DataFrame:
    """Rows with the number of their doc_id range; the first document of each range also ends the one before.

    Ranges hold about the square root of all rows, so both their number and their size stay small.
    Rows of a range are put in order, with the added document last (``guard`` 1).
    """
    ids = docs.select("doc_id")
    ranges = 2 * max(1, math.isqrt(ids.count()))
    firsts = ids.repartitionByRange(ranges, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first"))
    starts = np.sort(np.array([row["first"] for row in firsts.collect()], dtype=np.int64))

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            found = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
            yield pd.Series(2 * found + (starts[found] == ids.to_numpy()))

    own = F.struct(F.shiftright("code", 1).alias("range"), F.lit(0).alias("guard"))
    before = F.struct(F.pmod(F.shiftright("code", 1) - 1, F.lit(max(1, len(starts)))).alias("range"), F.lit(1).alias("guard"))
    return (
        docs.withColumn("code", place("doc_id"))
        .withColumn("place", F.explode(F.when(F.col("code") % 2 == 1, F.array(own, before)).otherwise(F.array(own))))
        .select("place.range", "place.guard", "doc_id", "text")
        .repartition("range")
        .sortWithinPartitions("range", "guard", "doc_id", "text")
    )


def _compared(texts: list[str], ids: list[int]) -> pa.RecordBatch:
    """One row for each text but the last, which only serves as the following one."""
    edited = [edited_text(text, following) for text, following in zip(texts, texts[1:])]
    prints = [sketch(s) for s in shingle_sets(pa.array(texts, pa.large_string()), SHINGLE_WORDS)]
    edited_prints = [sketch(s) for s in shingle_sets(pa.array(edited, pa.large_string()), SHINGLE_WORDS)]
    columns = [
        pa.array(ids[:-1], pa.int64()),
        pa.array([len(text) for text in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array([encode(p) for p in prints[:-1]], pa.string()),
        pa.array([encode(p) for p in edited_prints], pa.string()),
        pa.array([containment(*pair) for pair in zip(prints, edited_prints)], pa.float64()),
        pa.array([containment(*pair) for pair in zip(prints, prints[1:])], pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _PAIR_SCHEMA.split(", ")])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of the next document.

    ``docs`` needs doc_id and text. The edited copy ends in text of the document with the next
    doc_id; after the last comes the first. Returns one row per input row: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null texts count as
    empty, rows without doc_id come last in order, rows that share one follow each other by text, and
    a single document follows itself. No rows give no rows.
    """
    last = 2**63 - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[str] = []
        ids: list[int] = []
        size = 0
        for batch in batches:
            for guard, doc_id, text in zip(*(batch.column(name) for name in ("guard", "doc_id", "text"))):
                ends = guard.as_py() == 1
                if ends and not texts:
                    continue  # a second row with the id that ends the range
                texts.append(text.as_py())
                ids.append(doc_id.as_py())
                size += len(texts[-1])
                if ends or size > 4_000_000:
                    if len(texts) > 1:
                        yield _compared(texts, ids)
                    texts, ids = ([], []) if ends else (texts[-1:], ids[-1:])
                    size = sum(map(len, texts))

    return map_batches(_in_ranges(docs), run, _PAIR_SCHEMA).withColumn("doc_id", F.nullif("doc_id", F.lit(last)))
