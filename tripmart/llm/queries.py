"""Every operator applied to its whole table, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.collocations import mine_phrases
from tripmart.llm.decontamination import find_test_passages
from tripmart.llm.fingerprints import compare_with_edits
from tripmart.llm.host_trust import judge_urls
from tripmart.llm.language import identify_languages, language_samples
from tripmart.llm.mixing import mix_sources
from tripmart.llm.packing import pack_documents, vocabulary
from tripmart.llm.ranked_search import rank_documents
from tripmart.llm.secret_scan import report_secrets
from tripmart.llm.set_join import join_similar
from tripmart.llm.tables import read_table
from tripmart.llm.warc import read_archives, write_archives
from tripmart.plans.workspace import fresh_root


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: a row per piece, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2)
    samples = language_samples(docs.where(~F.col("held_out")))
    found = identify_languages(docs.select("doc_id", "text", "held_out"), samples)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how near they and the next document are."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with how many look live: a repository is a document, its owner the source."""
    return report_secrets(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules or by its host's place among the links."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, with the digest of what came back."""
    folder = fresh_root(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).drop("payload")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return join_similar(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items too, and in which."""
    found = find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, over all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, among all documents."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
