"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source's documents are laid end to end in a seeded random order and cut into blocks of
equal size. The mix has a fixed number of blocks in all; each output shard's blocks are given to
the sources with the highest quotients, so every shard holds whole blocks in the right proportions.
A source then gives its blocks in order, starting over when the mix repeats it.

All steps are DataFrame expressions. Only one row per source meets in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import stored, word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Target words of each source, from (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words. No target exceeds ``max_repeats`` times its source's size; what is above goes to the other
    sources by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room_per_weight", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("room", F.col("source_size") * float(max_repeats))
        .withColumn("room_per_weight", F.col("room") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after)).withColumn("place", F.row_number().over(by_room))
    # The first source with room for its share at this level sets the level of all after it.
    settled = F.min(F.when(F.col("room_per_weight") >= F.col("level"), F.struct("place", "level")))
    common = F.coalesce(settled.over(everything)["level"], F.lit(math.inf))
    return level.select(
        "source", "source_size", F.least(F.col("room"), common * F.col("weight")).alias("target")
    )


def shard_quotas(targets: DataFrame, block_words: int, shards: int) -> DataFrame:
    """Whole blocks that each source gives to shards 1 to ``shards``: (source, shard, blocks, blocks_so_far).

    The k-th block of a source has the quotient target / (2k - 1); the mix takes the blocks with the
    highest quotients. All but a few blocks of each source are sure to be among them, so only those
    few are ranked, however many blocks there are. Apportioning more blocks never takes one away, so a
    shard's quotas are the difference to the shards before it.
    """
    shard = Window.partitionBy("shard")
    votes, sources = F.sum("target").over(shard), F.count(F.lit(1)).over(shard)
    houses = (
        targets.where("target > 0")
        .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("votes", votes)
        .withColumn("slack", sources / 2)
        .withColumn("house", F.round(F.col("votes") / block_words * F.col("shard") / shards))
    )

    def seats(house: Column) -> Column:
        return F.floor(F.col("target") / F.col("votes") * F.greatest(house, F.lit(0.0)) + 0.5)

    bounded = houses.withColumn(
        "sure", F.greatest(seats(F.col("house") - F.col("slack")) - 1, F.lit(0)).cast("long")
    ).withColumn("possible", (seats(F.col("house") + F.col("slack")) + 1).cast("long"))
    best = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.col("source").isNull(), "source")
    open_blocks = (
        bounded.withColumn("open", F.col("house") - F.sum("sure").over(shard))
        .withColumn("block", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))))
        .withColumn("quotient", F.col("target") / (2 * F.col("block") - 1))
        .withColumn("won", (F.row_number().over(best) <= F.col("open")).cast("long"))
    )
    so_far = open_blocks.groupBy("source", "shard").agg((F.first("sure") + F.sum("won")).alias("blocks_so_far"))
    earlier = F.lag("blocks_so_far", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return so_far.withColumn("blocks", F.col("blocks_so_far") - earlier)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2,
    block_words: int | None = None,
    shards: int = 16,
    seed: int = 17,
) -> DataFrame:
    """Words that the mix takes of each document.

    ``docs`` needs doc_id, source and text; other columns are ignored. Returns doc_id, size,
    source_size, target, taken, and first_shard (the shard that its first taken word goes to, null if
    nothing is taken). Null and empty texts have size 0 and give nothing; documents without a source
    form a source of their own. Blocks have ``block_words`` words, by default 128, or a 16th of the least
    target if that is less, so that small sources give their share too. Repeated rows count separately; no rows give no rows. The same rows
    and seed give the same mix, however they are partitioned.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    # Running totals in two steps, so that no task needs a whole source: over buckets, then within each.
    buckets = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets)))
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"),
        F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"),
    )
    targets = stored(
        source_targets(totals.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, max_repeats),
        "mix-targets",
    )
    if block_words is None:
        least = targets.where("target > 0").agg(F.min("target")).first()[0] or 0
        block_words = min(128, max(1, int(least / 16)))
    quotas = shard_quotas(targets, block_words, shards).groupBy(F.col("source").alias("s")).agg(
        F.sum("blocks").alias("blocks"), F.sort_array(F.collect_list("blocks_so_far")).alias("shard_ends")
    )
    plan = targets.join(quotas, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("source_name"), "source_size", "target", "shard_ends",
        F.least(F.coalesce("blocks", F.lit(0)) * block_words, (F.col("source_size") * max_repeats).cast("long")).alias("give"),
    )
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size")
    start = F.col("bucket_start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.col("give") % F.greatest("source_size", F.lit(1))
    rounds = F.floor(F.col("give") / F.greatest("source_size", F.lit(1)))
    taken = rounds * F.col("size") + F.greatest(F.least(rest - F.col("start"), F.col("size")), F.lit(0))
    passed = F.size(F.filter("shard_ends", lambda end: end * block_words <= F.col("start")))
    return (
        sized.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("start", start)
        .join(plan, F.col("source").eqNullSafe(F.col("source_name")))
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), (passed + 1).alias("shard"))
        .withColumn("first_shard", F.when(F.col("taken") > 0, F.col("shard")))
        .drop("shard")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, to the nearest whole copy.

    Documents without doc_id are told apart by their texts.
    """
    # Hashes pass over nulls, so documents with a doc_id have the same place in the mix as without the second field.
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"))
    copies = mix_sources(docs.select(key.alias("doc_id"), "source", "text"), **settings).select(
        F.col("doc_id").alias("mixed_id"), F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int").alias("copies")
    )
    copies = copies.groupBy("mixed_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), key.alias("mixed_id")).join(copies, "mixed_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
