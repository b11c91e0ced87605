"""Joining documents whose sets of word shingles are nearly the same, by Jaccard similarity.

A size-aware join with a light and a heavy side. Shingles have one order for all documents, rare ones first.
Two sets that are similar enough must share some of their first shingles:

- light (small) sets are looked up by every pair of their first shingles, which few others share;
- heavy (large) sets would have too many pairs; they are looked up in lists by single shingle.

The size where heavy begins is the one with the least estimated cost. Equal sets are one set from the start.
Sets found together are compared in two rounds, so that a large group of near copies costs no more than its
size: first each set with the most central one it meets, then only those that are still in different groups.
Every pair that shares a lookup key ends up in one group or is compared, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.hashing import mix, shingle_hashes, text_slices, word_hashes
from tripmart.llm.tables import map_batches, stored

#: The most frequent shingles, by which the common order is set. Their number affects speed, not results.
FREQUENT_SHINGLES = 100_000
#: Cost of comparing two rows of one list, where moving a row to its list costs 1.
COMPARISON_COST = 0.01
#: Buckets that count a set's shingles by their last bits. The counts of two sets differ by no more than the sets do.
BUCKETS = 256
#: Bits that tell which documents' whole sets are needed. A document that shares a bit is read in vain, no more.
NEEDED_BITS = 2**23
#: Shingles kept beside each lookup key, those just before it in the common order. Their number affects speed, not results.
KEPT_BEFORE = 3


def _document_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingles, bounds) for runs of rows: each row's distinct shingles in ascending order."""
    with np.errstate(over="ignore"):
        for first, _, data, offsets in text_slices(texts):
            hashes, bounds = shingle_hashes(*word_hashes(data, offsets), words)
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            sizes = [len(s) for s in sets]
            yield first, np.concatenate(sets) if sets else hashes, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    with np.errstate(over="ignore"):
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)))
        return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _bucket_counts(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """How many shingles of each set fall in each bucket, a byte each; 255 stands for more."""
    rows = len(bounds) - 1
    places = np.repeat(np.arange(rows) * BUCKETS, np.diff(bounds)) + (shingles % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.minimum(np.bincount(places, minlength=rows * BUCKETS), 255).astype(np.uint8)
    starts = np.arange(rows + 1, dtype=np.int32) * BUCKETS
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(starts), pa.py_buffer(counts)])


def _read_sets(docs: DataFrame, words: int) -> DataFrame:
    """A row per document with its set's hash and size, and rows of shingles that are frequent where they were read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "set_key", "n", "shingle", "count"]
        for batch in batches:
            for first, shingles, bounds in _document_sets(batch.column("text"), words):
                rows = len(bounds) - 1
                own = batch.column("doc_id").slice(first, rows)
                none = pa.nulls(rows, pa.int64())
                keys, sizes = pa.array(_set_keys(shingles, bounds)), pa.array(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([own, keys, sizes, none, none], names)
                found, counts = np.unique(shingles, return_counts=True)
                often = counts >= 3
                none = pa.nulls(int(often.sum()), pa.int64())
                columns = [none, none, none, pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return map_batches(docs, run, "doc_id long, set_key long, n long, shingle long, count long")


def _first_shingles(docs: DataFrame, words: int, percent: int, frequent: DataFrame) -> DataFrame:
    """Each document's first shingles in the common order: (doc_id, set_key, n, first, scan, counts).

    A set of n can only be similar to sets that share ceil(percent * n / 100) of its shingles, so it
    must share one of its first n - that + 1, and two of one more. ``scan`` estimates the rows in
    the lists of the single shingles, and ``counts`` is the whole set's count by bucket.
    """
    rows = frequent.orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).collect()
    counted = np.array(sorted((row["shingle"] % 2**64, row["count"]) for row in rows), dtype=np.uint64).reshape(-1, 2)
    shared = docs.sparkSession.sparkContext.broadcast(counted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = (np.append(column, np.uint64(0)) for column in shared.value.T)
        known[-1] = np.uint64(2**64 - 1)
        ranks = np.ceil(np.log2(counts.astype(np.float64) + 1)).astype(np.uint8)
        for batch in batches:
            for begin, shingles, bounds in _document_sets(batch.column("text"), words):
                place = np.searchsorted(known, shingles)
                hit = known[place] == shingles
                rank, count = np.where(hit, ranks[place], 0).astype(np.uint8), np.where(hit, counts[place], 0)
                sizes = np.diff(bounds)
                taken = np.minimum(sizes, sizes - -(-sizes * percent // 100) + 2)
                chosen = [a + np.argsort(rank[a:b], kind="stable")[:k] for a, b, k in zip(bounds[:-1], bounds[1:], taken)]
                picked = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
                ends = np.concatenate(([0], np.cumsum(taken)))
                scan = np.concatenate(([0], np.cumsum(count[picked].astype(np.int64))))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles[picked].view(np.int64)))
                columns = [
                    batch.column("doc_id").slice(begin, len(sizes)), pa.array(_set_keys(shingles, bounds)), pa.array(sizes),
                    lists, pa.array(scan[ends[1:]] - scan[ends[:-1]]), _bucket_counts(shingles, bounds),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "n", "first", "scan", "counts"])

    return map_batches(docs, run, "doc_id long, set_key long, n long, first array<long>, scan long, counts binary")


def heavy_size(costs: list[tuple[int, float, float]]) -> int:
    """The size from which sets count as heavy, with the least total cost.

    ``costs`` has (band, cost as light, cost as heavy) for bands of sizes from 2 ** band.
    """
    bands = sorted(costs)
    choices = [band for band, _, _ in bands] + [bands[-1][0] + 1] if bands else [0]

    def total(limit: int) -> float:
        # Sets just under the limit are listed by single shingles too, as they may be similar to heavy ones.
        return sum(light for b, light, _ in bands if b < limit) + sum(heavy for b, _, heavy in bands if b >= limit - 1)

    return 2 ** min(choices, key=lambda limit: (total(limit), limit))


def _lookup_keys(sets: DataFrame, heavy: int, percent: int) -> DataFrame:
    """Pairs of first shingles for light sets, single ones for those that may meet heavy ones: (key, set_key, n, single, place).

    ``place`` counts a single shingle's place among its set's from the end of the common order: 1 is the last of the first shingles.
    """
    pairs = F.flatten(
        F.transform("first", lambda a, i: F.transform(F.expr("first"), lambda b, j: F.when(j > i, F.xxhash64(a, b))))
    )
    light = sets.where(F.col("n") < heavy).select(
        F.explode(F.array_compact(pairs)).alias("key"), "set_key", "n", F.lit(False).alias("single"), F.lit(None).cast("int").alias("place")
    )
    own = F.reverse(F.slice("first", 1, F.greatest(F.size("first") - 1, F.lit(1))))
    single = sets.where(F.col("n") * 100 >= heavy * percent).select(F.posexplode(own).alias("place", "key"), "set_key", "n", F.lit(True).alias("single"))
    return light.unionByName(single.withColumn("place", F.col("place") + 1))


def _whole_sets(docs: DataFrame, words: int, needed: DataFrame) -> DataFrame:
    """(set_key, shingles) of the needed sets, each read from the one document that stands for it."""
    bit = F.pmod("doc_id", F.lit(NEEDED_BITS)) + 1  # the bitmap functions count from 1
    maps = needed.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(NEEDED_BITS, dtype=bool)
    for row in maps:
        own = np.unpackbits(np.frombuffer(bytes(row["bits"]), np.uint8), bitorder="little")
        bits[(row["bucket"] - 1) * len(own) : row["bucket"] * len(own)] = own
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))  # 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids = batch.column("doc_id").fill_null(-1).to_numpy()
            batch = batch.filter(pa.array(wanted[ids % NEEDED_BITS]))
            for begin, shingles, bounds in _document_sets(batch.column("text"), words):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                columns = [batch.column("doc_id").slice(begin, len(lists)), pa.array(_set_keys(shingles, bounds)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_key", "shingles"])

    return map_batches(docs, run, "doc_id long, set_key long, shingles array<long>").join(needed, ["doc_id", "set_key"]).drop("doc_id")


def _near_by_counts(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose counts by bucket already differ by more than similar sets can."""
    first, second = (
        sets.select(F.col("set_key").alias(name), F.col("n").alias(f"{name}_n"), F.col("counts").alias(f"{name}_counts")) for name in "ab"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(f"{name}_counts").to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int16) for name in "ab"
            )
            sizes = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            near = np.abs(a - b).sum(axis=1, dtype=np.int64) * (100 + percent) <= sizes * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return map_batches(pairs.join(first, "a").join(second, "b"), run, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, standing: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar enough; only documents of likely ones are read again."""
    pairs = stored(_near_by_counts(pairs, sets, percent), "pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    whole = stored(_whole_sets(docs, words, standing.join(paired, "set_key", "left_semi")), "whole-sets")
    first, second = (whole.select(F.col("set_key").alias(name), F.col("shingles").alias(f"{name}_shingles")) for name in "ab")
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - both
    return stored(pairs.join(first, "a").join(second, "b").where(both * 100 >= either * percent).select("a", "b"), "links")


def _near_in_size(percent: int) -> Column:
    """Whether two sets of sizes a_n and b_n can be similar at all: they share no more than the smaller one holds."""
    return F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent


def _least_shared(percent: int) -> Column:
    """How many of their first shingles two similar sets of sizes a_n and b_n share at least.

    Whichever set's first shingles end earlier in the common order, its later ones are the only
    ones the two can share besides the first ones they both have.
    """
    needed = F.ceil((F.col("a_n") + F.col("b_n")) * percent / (100 + percent))
    later = F.greatest(F.ceil(F.col("a_n") * percent / 100), F.ceil(F.col("b_n") * percent / 100)) - 1
    return needed - later


def _with_centre(keys: DataFrame, percent: int) -> DataFrame:
    """For each set, the one it meets most among the most central sets of its keys: pairs (a, b)."""
    best = keys.groupBy("key").agg(F.max(F.struct("central", "set_key", "n")).alias("centre"))
    met = keys.join(best, "key").where("set_key <> centre.set_key").select(
        F.col("set_key").alias("a"), F.col("n").alias("a_n"), "single", F.col("centre.set_key").alias("b"), F.col("centre.n").alias("b_n")
    ).where(_near_in_size(percent))
    counted = met.groupBy("a", "b").agg(F.count(F.when(F.col("single"), 1)).alias("met"), F.first(_least_shared(percent)).alias("least"))
    most = counted.where("met = 0 or met >= least").groupBy("a").agg(F.max(F.struct("met", "b")).alias("most"))
    return most.select("a", F.col("most.b").alias("b"))


def _still_apart(keys: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a key, lie in different groups, and may be similar by what is known of them."""
    grouped = stored(
        keys.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key")),
        "grouped-keys",
    )
    mixed = (
        grouped.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("central", "component")).alias("main"))
        .where("low <> high")
        .select("key", F.col("main.component").alias("main"))
    )
    left = mixed.join(grouped, "key").where("component <> main").select(
        "key", "main", "single", F.col("set_key").alias("a"), F.col("n").alias("a_n"), F.col("rest").alias("a_rest"), F.col("after").alias("a_after"),
        F.col("before").alias("a_before"), F.col("component").alias("a_component"),
    )
    right = grouped.select(
        "key", F.col("set_key").alias("b"), F.col("n").alias("b_n"), F.col("rest").alias("b_rest"), F.col("after").alias("b_after"),
        F.col("before").alias("b_before"), F.col("component").alias("b_component"),
    )
    # All that two sets share comes from the first shingle they share on, in the common order. Of the set whose first
    # shingles end earlier in that order, those that no other set has among its own first ones can't be shared either.
    most = F.least("a_after", "b_after", F.greatest("a_rest", "b_rest"))
    enough = ~F.col("single") | (most * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent)
    apart = F.expr("a_component <> b_component and (b_component = main or a < b)")
    # Two sets that share a single shingle also meet in each one they share before it, where the bound above is no lower.
    # One meeting is enough, so those that follow soon after another are left out; the first one never is.
    again = F.col("single") & F.coalesce(F.arrays_overlap("a_before", "b_before"), F.lit(False))
    # Which of the two is left depends on the key, so they are put in one order before all their keys are counted.
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    met = left.join(right, "key").where(_near_in_size(percent) & apart & enough & ~again).select(*pair, "single", _least_shared(percent).alias("least"))
    counted = met.groupBy("a", "b").agg(
        F.max("single").alias("single"), F.count(F.when(~F.col("single"), 1)).alias("met_pairs"), F.first("least").alias("least")
    )
    # Light sets have one more first shingle, and meet in every pair of those that they share.
    return counted.where("single or met_pairs >= least * (least + 1) / 2").select("a", "b")


def join_similar(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents that are linked by similar sets of word shingles.

    ``docs`` needs doc_id and text. Two documents link if their shared shingles are at least
    ``percent`` (67 to 100) of all shingles of both. A text of fewer words has its whole sequence as its only
    shingle; one without words, or null, has none and links with nothing. Returns doc_id, n_shingles
    and component_id, the smallest doc_id reachable by links, a row per input row. Rows that repeat a text are
    linked as any copies are; a row without doc_id counts in no group's name and has none itself if alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    read = stored(_read_sets(docs, shingle_words), "document-sets")
    documents = read.where("shingle is null").select("doc_id", "set_key", "n")
    standing = stored(documents.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "standing")
    frequent = read.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count"))
    sets = stored(
        _first_shingles(docs, shingle_words, percent, frequent).join(standing, ["doc_id", "set_key"]).dropDuplicates(["doc_id", "set_key"]), "first-shingles"
    )
    first = F.size("first")
    costs = sets.groupBy(F.floor(F.log2("n")).cast("int").alias("band")).agg(
        F.sum(first * (first - 1) / 2).alias("light"), F.sum(first + F.col("scan") * COMPARISON_COST).alias("heavy")
    )
    heavy = heavy_size([tuple(row) for row in costs.collect()])
    keys = _lookup_keys(sets, heavy, percent)
    lengths = keys.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # From a first shingle on: all of the set's shingles (after), and those of them that some other set has among its first ones
    # or that come behind the first ones (rest).
    # Before are the shared first shingles that precede it.
    places = Window.partitionBy("set_key", "single").orderBy("place")
    later = F.row_number().over(places)
    before = F.when(F.col("single"), F.collect_list("key").over(places.rowsBetween(1, KEPT_BEFORE)))
    behind = F.ceil(F.col("n") * percent / 100) - 1
    central = F.sum("length").over(Window.partitionBy("set_key"))
    # Both windows hold the few first shingles of one set, and share one shuffle.
    keys = keys.join(lengths, "key").repartition("set_key").select(
        "*", (later + behind).alias("rest"), (F.col("place") + behind).alias("after"), before.alias("before")
    ).drop("place")
    keys = stored(keys.withColumn("central", central), "shared-keys")
    links = _similar(_with_centre(keys, percent), sets, docs, shingle_words, standing, percent)
    apart = _still_apart(keys, connected_components(links), percent)
    links = links.unionByName(_similar(apart, sets, docs, shingle_words, standing, percent))
    groups = connected_components(links).withColumnRenamed("node", "set_key")
    named = standing.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.select("set_key", "component").join(names, "component").select("set_key", "component_id")
    return documents.join(by_set, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group that ``join_similar`` finds.

    Of rows that repeat a doc_id one stays. Rows without doc_id can't be told apart and all stay.
    """
    groups = join_similar(docs, shingle_words, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("kept_id"))
    first = rows.join(kept, "kept_id").dropDuplicates(["kept_id"]).select("row.*")
    return first.unionByName(docs.where("doc_id is null"))
