"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage before kept. All but
the last return the columns of the documents table. ``run`` writes every stage's result to the
cluster's shared folder and reads it back, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.language import identify_languages, language_samples
from tripmart.llm.mixing import mixed_documents
from tripmart.llm.packing import pack_documents, vocabulary
from tripmart.llm.secret_scan import redact_secrets
from tripmart.llm.set_join import one_of_each_group
from tripmart.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters go, and those that could be two languages.

    Null and empty texts go too. Repeated rows share their text's fate, and an empty table stays empty.
    """
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    clear = identify_languages(docs.select("text", others), language_samples(docs)).where("accepted")
    return clear.select(*[F.col("text") if name == "text" else F.col("others").getField(name).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, that with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without doc_id all stay.
    """
    return one_of_each_group(docs, shingle_words=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with live-looking secrets replaced by a mark. Null texts stay null, repeated rows stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources by weight takes it. Rows without source are one source, the last."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of 1024. Repeated rows are packed each."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
