"""Language identification by compression.

Each language has a Zstandard dictionary of raw sample text. A text is encoded with every
dictionary, and the language whose dictionary gives the fewest bytes wins. A narrow margin over the
second language rejects the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.tables import map_batches

UNDETERMINED = "und"
#: Texts are encoded in pieces of this many bytes, so that a long text keeps leaning on the dictionary
#: instead of on its own earlier lines.
PIECE_BYTES = 8000
_LETTER = regex.compile(r"\p{L}")
_ONLY_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Every dictionary ends in these bytes and every piece begins with them. Without something to
#: compress, the encoder would store the shortest texts as they are, at the same size in all languages.
_OPENING = bytes(range(33, 97)) + b" "
_SETTINGS = {"min_match": 3, "strategy": zstandard.STRATEGY_BTLAZY2, "write_content_size": False, "write_dict_id": False}


def plain_letters(text: str) -> bytes:
    """Lower-case words with single spaces; punctuation and digits say nothing about the language."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_ONLY_LETTERS).split())


def language_samples(labelled: DataFrame, sample_rows: int = 128, sample_chars: int = 800) -> dict[str, bytes]:
    """Dictionary content of each language, from (text, lang) rows with both set.

    At most ``sample_rows`` texts a language, those with the smallest hash, give
    ``sample_chars`` characters each from a place set by that hash. This bounds the sample to about
    100 kB a language at any corpus size.
    """
    labelled = labelled.where("text is not null and lang is not null and length(text) > 0").withColumn(
        "draw", F.abs(F.xxhash64(F.lit("language sample"), "text"))
    )
    order = Window.partitionBy("lang").orderBy("draw")
    chosen = labelled.select("lang", "draw").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= sample_rows)
    start = F.col("draw") % F.greatest(F.length("text") - sample_chars, F.lit(1)) + 1
    rows = (
        labelled.join(F.broadcast(chosen.select("lang", "draw").distinct()), ["lang", "draw"])
        .select("lang", "draw", F.substring("text", start, F.lit(sample_chars)).alias("part"))
        .groupBy("lang", "draw")
        .agg(F.max("part").alias("part"))
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["draw"])):
        parts.setdefault(row["lang"], []).append(row["part"])
    return {lang: plain_letters("\n".join(own)) for lang, own in parts.items()}


class LanguageEncoder:
    """Encodes texts with each language's dictionary."""

    def __init__(self, samples: dict[str, bytes], level: int = 6):
        self.languages = sorted(samples)
        settings = zstandard.ZstdCompressionParameters.from_level(level, **_SETTINGS)
        self._encoders = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(samples[lang] + _OPENING, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self._encoders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings))

    def classify(self, text: str | None) -> tuple[str, float]:
        """(language, score): the score is the share of bytes saved against the second language."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        sizes = np.zeros(len(self.languages))
        letters = plain_letters(text)
        for start in range(0, len(letters), PIECE_BYTES):
            piece = _OPENING + letters[start : start + PIECE_BYTES] + b" "
            sizes += [len(encoder.compress(piece)) for encoder in self._encoders]
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        second = sizes[order[1]] if len(order) > 1 else 2 * best
        return self.languages[order[0]], float(1 - best / second)


def identify_languages(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.002) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and accepted, in place of any columns of these names.

    ``docs`` needs text. Null texts and texts without a letter are ``und`` with score 0 and not
    accepted; so is every text if there are no samples. A text whose score is under ``min_margin``
    keeps its likeliest language but is not accepted. Ties go to the first language by name.
    """
    spark = docs.sparkSession
    kept = [name for name in docs.columns if name not in ("lang_pred", "score", "accepted")]
    docs = docs.select(*kept)
    schema = StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    shared = spark.sparkContext.broadcast(samples)  # about 100 kB a language

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = LanguageEncoder(shared.value)
        for batch in batches:
            found = [encoder.classify(text.as_py()) for text in batch.column("text")]
            score = np.array([s for _, s in found], dtype=np.float64)
            known = np.array([lang != UNDETERMINED for lang, _ in found], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()), pa.array(score), pa.array(known & (score >= min_margin))],
                names=[*batch.schema.names, "lang_pred", "score", "accepted"],
            )

    return map_batches(docs, classify, schema)
