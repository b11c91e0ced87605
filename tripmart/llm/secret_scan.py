"""Finding secrets, and telling live-looking credentials from copied examples by who holds them.

Every candidate value is hashed and counted over the corpus by distinct repositories and owners. A
value that several owners or very many repositories hold is an example that was copied around; one that a
single owner holds in few places looks live.
Patterns are wide where that count can decide: any long run of mixed letters and digits is a candidate,
and becomes a finding only if one owner alone holds it.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import stored

#: Kind, pattern, the least length of a finding (of group 2 for assignments), in the order of the report.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNMENT, 6),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
    "token": (r"[A-Za-z0-9+/_=-]{24,}", 24),
}
BASE_KINDS = ("assign", "access", "hex")
SECRET_MARK = "[SECRET]"


def _matches(kind: str) -> Column:
    """(place in the text, characters before it since the last match, match, value) of every match of a kind."""
    pattern, _ = KINDS[kind]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(2)) if kind == "assign" else found
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    rows = F.arrays_zip(
        F.transform(found, lambda m, i: i).alias("turn"), F.slice(gaps, 1, F.size(found)).alias("gap"),
        found.alias("match"), values.alias("value"),
    )
    return F.when(F.col("text").rlike(pattern), rows).otherwise(F.filter(rows, lambda _: F.lit(False)))


def _candidates(docs: DataFrame) -> DataFrame:
    """Spans of every kind, one row each, with the text's hash in place of the text."""
    by_kind = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), _matches(kind).alias("found")) for rank, kind in enumerate(KINDS)])
    turns = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("match")).over(turns.rowsBetween(Window.unboundedPreceding, 0))
    least = F.element_at(F.create_map(*[F.lit(x) for kind, (_, n) in KINDS.items() for x in (kind, n)]), F.col("kind"))
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]") & ~F.col("value").rlike("^[0-9a-f]+$")
    return (
        docs.where(F.col("text").rlike("|".join(pattern for pattern, _ in KINDS.values())))
        .withColumn("by_kind", F.explode(by_kind))
        .select("doc_id", "text_hash", "repository", "owner", "by_kind.rank", "by_kind.kind", F.explode("by_kind.found").alias("m"))
        .select("*", "m.turn", "m.gap", "m.match", "m.value")
        .groupBy("doc_id", "text_hash", "rank", "kind", "turn")  # repeated rows give their spans once
        .agg(*[F.max(name).alias(name) for name in ("repository", "owner", "gap", "match", "value")])
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("match"))
        .where((F.length("value") >= least) & ((F.col("kind") != "token") | mixed))
        .withColumn("value_hash", F.sha2("value", 256))
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories that hold each value, by hash. Holders are reduced before they are counted."""
    holders = candidates.select("value_hash", "owner", "repository").distinct()
    by_owner = holders.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("n"))
    return by_owner.groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def _prepared(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
    )


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = 3, example_repositories: int = 50) -> DataFrame:
    """Spans of secrets with how widely each value is held.

    ``docs`` needs doc_id, text and the two columns that name a text's repository and owner; null
    names count as one. Returns doc_id, text_hash, rank, kind, start, end (characters, end exclusive),
    match, value_hash, owners, repositories and live: whether fewer than ``example_owners`` owners and
    fewer than ``example_repositories`` repositories hold the value. Spans of kind ``token`` are kept only if
    they look live, a single owner holds them and they lie in no other span. Null and empty texts have none; repeated rows give their spans once.
    """
    candidates = stored(_candidates(_prepared(docs, repository, owner)), "secret-candidates")
    order = Window.partitionBy("doc_id", "text_hash").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy("doc_id", "text_hash").orderBy(F.desc("end"), "rank", F.desc("start")).rowsBetween(Window.unboundedPreceding, -1)
    base = F.col("kind") != "token"
    covered = (F.coalesce(F.max(F.when(base, F.col("end"))).over(order), F.lit(0)) > F.col("start")) | (
        F.coalesce(F.min(F.when(base, F.col("start"))).over(behind), F.lit(2**62)) < F.col("end")
    )
    return (
        candidates.withColumn("covered", covered)
        .join(ownership(candidates), "value_hash")
        .withColumn("live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
        .where(base | (F.col("live") & (F.col("owners") == 1) & ~F.col("covered")))
        .select("doc_id", "text_hash", "rank", "kind", "start", "end", "match", "value_hash", "owners", "repositories", "live")
    )


def report_secrets(docs: DataFrame, **settings) -> DataFrame:
    """One row per document: counts of each base kind, its spans, and how many look live.

    Takes what ``find_secrets`` takes. Spans are written kind:start:end, in order of start, joined by commas;
    base_sha256 is the hash of those of the base kinds. Documents without secrets have zero counts.
    """
    span = F.concat_ws(":", "kind", "start", "end")
    found = (
        find_secrets(docs, **settings)
        .groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "rank", span.alias("span")))).alias("all"),
            *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE_KINDS],
            F.count(F.when(F.col("live"), 1)).alias("n_live"), F.max("owners").alias("most_owners"),
        )
    )
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    spans = F.coalesce("all", F.expr("array()").cast("array<struct<start:bigint,rank:int,span:string>>"))
    base = F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))

    def written(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: s["span"]), ",")

    return (
        docs.select("doc_id", text_hash.alias("text_hash"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
        .select(
            "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
            F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"),
            F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"), F.coalesce("most_owners", F.lit(0)).cast("long").alias("most_owners"),
        )
    )


def redact_secrets(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``[SECRET]``; copied examples stay.

    Secrets are cut out by their places, and those that overlap become one mark. Null texts stay null.
    """
    found = find_secrets(docs, **settings).where("live").groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("secrets")
    )
    kept = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("d"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("h"))
    text = F.col("row.text")

    def cut(done: Column, secret: Column) -> Column:
        """The text up to a secret's end, with a mark for it unless the last one covers its start."""
        start, end = secret["start"].cast("int"), secret["end"].cast("int")
        between = F.substring(text, done["end"] + 1, start - done["end"])
        marked = F.when(start >= done["end"], F.concat(done["marked"], between, F.lit(SECRET_MARK))).otherwise(done["marked"])
        return F.struct(marked.alias("marked"), F.greatest(done["end"], end).alias("end"))

    begin = F.struct(F.lit("").alias("marked"), F.lit(0).alias("end"))
    redacted = F.aggregate("secrets", begin, cut, lambda done: F.concat(done["marked"], F.substring(text, done["end"] + 1, F.length(text))))
    joined = kept.join(found, F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash")), "left")
    return joined.select(F.col("row").withField("text", F.when(F.col("secrets").isNull(), text).otherwise(redacted)).alias("row")).select("row.*")
