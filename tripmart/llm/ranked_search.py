"""Exact top-k search for the items of a benchmark, by the best position algorithm.

Documents are indexed in shards, each inside one task. A shard has a list for each query term: its documents
by falling impact. A query reads its lists from the top in step and looks up every new document in all the
other lists, which marks its places there as seen. The best position of a list is the last one before its first
unseen place. No unseen document can score more than the impacts at the best positions add up to, so the search ends
once that sum is below the k-th score. Word statistics are those of all documents, so the shards' best
merge into the exact result. All scores are whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.hashing import ALPHANUMERIC, text_slices, word_hashes
from tripmart.llm.tables import map_batches

#: Documents of a shard.
SHARD_DOCS = 16_384
#: Query texts that are sent to all shards at once. More of them take further passes over the documents.
QUERY_BYTES = 4_000_000
#: Places that a query reads from each list at first; every further step reads twice as many.
FIRST_STEP = 16


def _query_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in order, and each text's bounds among them."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    with np.errstate(over="ignore"):
        for _, _, data, offsets in text_slices(texts):
            hashes, bounds = word_hashes(data, offsets, ALPHANUMERIC)
            words.append(hashes)
            counts.append(np.diff(bounds))
    return np.concatenate(words), np.cumsum(np.concatenate(counts))


class Queries:
    """Queries with their distinct terms, which are numbered in one vocabulary."""

    def __init__(self, items: pa.Table):
        words, bounds = _query_terms(items["text"].combine_chunks())
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        names = items["item_id"].combine_chunks().dictionary_encode("encode")
        self.items, owners = names.dictionary, np.repeat(names.indices.to_numpy(), np.diff(bounds))
        pairs = np.unique(owners * max(1, len(self.vocabulary)) + numbers)
        self.bounds = np.searchsorted(pairs // max(1, len(self.vocabulary)), np.arange(len(self.items) + 1))
        self.terms = pairs % max(1, len(self.vocabulary))
        self.weights = np.zeros(len(self.vocabulary), np.int64)


def _occurrences(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of the vocabulary's terms by row and term, and each row's length in terms."""
    cells, counts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    with np.errstate(over="ignore"):
        for first, _, data, offsets in text_slices(texts):
            words, bounds = word_hashes(data, offsets, ALPHANUMERIC)
            lengths.append(np.diff(bounds))
            if not len(vocabulary):
                continue
            terms = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            rows = np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds))
            known = vocabulary[terms] == words
            found, times = np.unique(rows[known] * len(vocabulary) + terms[known], return_counts=True)
            cells.append(found)
            counts.append(times)
    cell, size = np.concatenate(cells), max(1, len(vocabulary))
    return cell // size, cell % size, np.concatenate(counts), np.concatenate(lengths)


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and the documents that hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, terms, _, lengths = _occurrences(batch.column("text"), shared.value)
            found, documents = np.unique(terms, return_counts=True)
            numbers = pa.array(np.concatenate(([-2, -1], found)), pa.int64())
            yield pa.RecordBatch.from_arrays([numbers, pa.array(np.concatenate(([np.count_nonzero(lengths), lengths.sum()], documents)))], ["term", "n"])

    counted = map_batches(docs.select("text"), run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {row["term"]: row["n"] for row in counted}  # a row per query term
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(term, 0) for term in range(len(vocabulary))], dtype=np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """Impact lists of some documents, each beside the places that its documents have in them."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, vocabulary: np.ndarray, documents: int, words: int):
        rows, self._terms, counts, lengths = _occurrences(texts, vocabulary)
        lengths = 100 - 90 + 90 * lengths * documents // max(1, words)
        self._ids = ids
        self._impacts = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[rows])
        self._bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
        order = np.lexsort((-self._impacts, self._terms))
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._listed, self._falling = rows[order], self._impacts[order]
        self._lists = np.searchsorted(self._terms[order], np.arange(len(vocabulary) + 1))
        self._seen = np.zeros(len(order) + 1, dtype=bool)  # the last one is never seen

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k highest (score, doc_id) with a score over 0, equal scores by doc_id.

        ``weights`` has the weight of every term of the vocabulary, 0 for those not in ``terms``.
        """
        starts, ends = self._lists[terms], self._lists[terms + 1]
        starts, ends, own = starts[starts < ends], ends[starts < ends], weights[terms[starts < ends]]
        best, read, step = starts.copy(), starts.copy(), FIRST_STEP
        scores, found, marked = np.zeros(0, np.int64), np.zeros(0, np.int64), [np.zeros(0, np.int64)]
        done = np.zeros(len(self._ids), dtype=bool)
        while len(starts):
            until = np.minimum(read + step, ends)
            new = self._listed[_ranges(read, until - read)]
            new = np.unique(new[~done[new]])
            read, step = until, step * 2
            if len(new):
                done[new] = True
                # Every list that holds a new document is looked up at that document's place.
                sizes = self._bounds[new + 1] - self._bounds[new]
                entries = _ranges(self._bounds[new], sizes)
                weight = weights[self._terms[entries]]
                scores = np.concatenate((scores, np.add.reduceat(weight * self._impacts[entries], np.cumsum(sizes) - sizes)))
                found = np.concatenate((found, new))
                marked.append(self._places[entries[weight > 0]])
                self._seen[marked[-1]] = True
                top = np.lexsort((self._ids[found], -scores))[:k]
                scores, found = scores[top], found[top]
            for i, end in enumerate(ends.tolist()):
                if best[i] < end:
                    unseen = int(self._seen[best[i] : end].argmin())
                    best[i] = end if self._seen[best[i] + unseen] else best[i] + unseen
            # A list that was seen to its end holds no other document.
            limit = int((own * self._falling[np.maximum(best - 1, starts)])[best < ends].sum())
            if (len(found) == k and limit < scores[-1]) or (best >= ends).all():
                break
        for places in marked:
            self._seen[places] = False
        return [(score, doc_id) for score, doc_id in zip(scores.tolist(), self._ids[found].tolist()) if score > 0]


def _search_part(docs: DataFrame, items: pa.Table, kind: T.DataType, k: int) -> DataFrame:
    queries = Queries(items)
    documents, words, holding = _statistics(docs, queries.vocabulary)
    queries.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(queries)  # bounded by QUERY_BYTES

    def hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        queries = shared.value
        shard = Shard(batch.column("doc_id").to_numpy(), batch.column("text"), queries.vocabulary, documents, words)
        weights, rows = np.zeros_like(queries.weights), []
        for item, (a, b) in enumerate(zip(queries.bounds[:-1].tolist(), queries.bounds[1:].tolist())):
            terms = queries.terms[a:b][queries.weights[queries.terms[a:b]] > 0]
            weights[terms] = queries.weights[terms]
            rows += [(item, doc_id, score) for score, doc_id in shard.best(terms, weights, k)]
            weights[terms] = 0
        found = np.array(rows, np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays([queries.items.take(pa.array(found[:, 0])), pa.array(found[:, 1]), pa.array(found[:, 2])], ["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SHARD_DOCS):
                yield hits(batch.slice(first, SHARD_DOCS))

    schema = T.StructType([T.StructField("item_id", kind), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return map_batches(docs.where("doc_id is not null"), run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item: (item_id, rank, doc_id, score).

    ``docs`` needs doc_id and text, ``items`` item_id and text. Terms are runs of letters, digits and characters
    beyond ASCII; A-Z count as a-z. Every term of an item counts once, by its rarity among the documents and its
    share of a document. Equal scores go by doc_id. Documents that share no term with an item aren't
    returned for it, nor are terms that all documents hold of any weight. Texts that are null have no terms. Rows that repeat an
    item_id are one item, with the terms of all; one without item_id is an item too. Documents without doc_id
    count in the statistics only.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES))
    found = None
    for part in range(parts):
        hits = _search_part(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow(), items.schema["item_id"].dataType, k)
        found = hits if found is None else found.unionByName(hits)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
