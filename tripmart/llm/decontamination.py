"""Finding passages of benchmark items in training documents.

Each batch of documents becomes a full-text index of its own (:mod:`tripmart.llm.phrase_index`), in which all test
phrases are looked up at once. Only words that occur in some test phrase get a number; any other word
ends a piece of the indexed text, and pieces shorter than the shortest phrase hold none. Occurrences that
touch or overlap are merged into spans that can be cut from the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hashing import ALPHANUMERIC, text_slices, word_hashes
from tripmart.llm.phrase_index import PhraseIndex
from tripmart.llm.tables import map_batches, stored

#: The same words as in the index: letters, digits and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Longer runs of known words are cut into pieces that overlap by one phrase less a word.
PIECE_WORDS = 48
#: Words that one index holds.
INDEX_WORDS = 2_000_000
#: Test texts that are sent to all tasks at once. More of them take further passes over the documents.
TEST_BYTES = 16_000_000


def _row_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    with np.errstate(over="ignore"):
        for _, _, data, offsets in text_slices(texts):
            hashes, bounds = word_hashes(data, offsets, ALPHANUMERIC)
            words.append(hashes)
            counts.append(np.diff(bounds))
    return np.concatenate(words), np.cumsum(np.concatenate(counts))


class ItemPhrases:
    """The distinct phrases of test items: every run of ``window`` words, or all words of a shorter item."""

    def __init__(self, items: pa.Table, window: int):
        words, bounds = _row_words(items["text"].combine_chunks())
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        phrases, owners = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for item, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = np.zeros((min(1, b - a), window), np.int64)
            if b - a >= window:
                own = np.lib.stride_tricks.sliding_window_view(numbers[a:b] + 1, window)[:, ::-1]
            elif b > a:
                own[0, : b - a] = numbers[a:b][::-1] + 1
            phrases.append(own)
            owners.append(np.full(len(own), item))
        self.phrases, phrase = np.unique(np.concatenate(phrases), axis=0, return_inverse=True)
        self.lengths = (self.phrases > 0).sum(axis=1)
        # The items of each phrase, phrase by phrase.
        self.names, name = np.unique(np.array(items["item_id"].to_pylist(), dtype=object), return_inverse=True)
        pairs = np.unique(phrase.ravel() * max(1, len(self.names)) + name[np.concatenate(owners)])
        self._items = pairs % max(1, len(self.names))
        self._bounds = np.searchsorted(pairs // max(1, len(self.names)), np.arange(len(self.phrases) + 1))

    def items(self, rows: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (row, item) of found (row, phrase)."""
        pairs = np.unique(rows * len(self.phrases) + phrases)
        rows, phrases = pairs // len(self.phrases), pairs % len(self.phrases)
        sizes = self._bounds[phrases + 1] - self._bounds[phrases]
        places = np.repeat(self._bounds[phrases] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(rows, sizes) * len(self.names) + self._items[places])
        return pairs // len(self.names), pairs % len(self.names)


def _occurrences(tests: ItemPhrases, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, phrase) of every occurrence of a test phrase within a row's words."""
    none = np.zeros(0, np.int64)
    if not len(tests.phrases) or not len(words):
        return none, none
    numbers = np.minimum(np.searchsorted(tests.vocabulary, words), len(tests.vocabulary) - 1)
    places = np.flatnonzero(tests.vocabulary[numbers] == words)
    numbers = numbers[places] + 1
    # Runs of known words that follow each other in one row.
    rows = np.searchsorted(bounds, places, "right")
    edges = np.flatnonzero(np.concatenate(([True], (np.diff(places) > 1) | (np.diff(rows) > 0), [True])))
    begins, sizes = edges[:-1], np.diff(edges)
    long = sizes >= tests.lengths.min()
    begins, sizes = begins[long], sizes[long]
    # Pieces of the runs, so that the order of suffixes needs few steps.
    overlap = tests.phrases.shape[1] - 1
    pieces = np.maximum(1, -(-(sizes - overlap) // PIECE_WORDS))
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(begins, pieces) + number * PIECE_WORDS
    lengths = np.minimum(PIECE_WORDS + overlap, np.repeat(begins + sizes, pieces) - starts)
    shards = np.cumsum(lengths + 1) // INDEX_WORDS
    found, phrases = [none], [none]
    for a, b in zip(*(np.searchsorted(shards, np.unique(shards), side) for side in ("left", "right"))):
        start, length = starts[a:b], lengths[a:b]
        begin = np.cumsum(length + 1) - length - 1
        inside = np.arange(begin[-1] + length[-1] + 1) - np.repeat(begin, length + 1)
        source = np.repeat(start, length + 1) + inside
        last = inside == np.repeat(length, length + 1)
        source[last] = 0
        index = PhraseIndex(np.where(last, 0, numbers[source]), length)
        low, high = index.find(tests.phrases)
        suffixes = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange((high - low).sum())
        found.append(places[source[index.locate(suffixes)]])
        phrases.append(np.repeat(np.arange(len(low)), high - low))
    return np.concatenate(found), np.concatenate(phrases)


def _runs(hit: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, end) of the runs of hit words within rows."""
    places = np.flatnonzero(hit)
    rows = np.searchsorted(bounds, places, "right") - 1
    edges = np.flatnonzero(np.concatenate(([True], (np.diff(places) > 1) | (np.diff(rows) > 0), [True]))) if len(places) else np.zeros(1, np.int64)
    return rows[edges[:-1]], places[edges[:-1]], places[edges[1:] - 1] + 1


def _scan(docs: DataFrame, items: pa.Table, window: int, last: bool) -> DataFrame:
    """``docs`` with the hit words and items of these tests added to those of earlier ones.

    After the ``last`` tests, texts without hits aren't needed and become null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ItemPhrases(items, window))  # bounded by TEST_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for batch in batches:
            words, bounds = _row_words(batch.column("text"))
            first, phrase = _occurrences(tests, words, bounds)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, first, 1)
            np.subtract.at(edges, first + tests.lengths[phrase], 1)
            earlier = [(row, a, b) for row, spans in enumerate(batch.column("hits").to_pylist()) for a, b in zip(spans[::2], spans[1::2])]
            for row, a, b in earlier:
                edges[bounds[row] + a] += 1
                edges[bounds[row] + b] -= 1
            hits: list[list[int]] = [[] for _ in range(len(batch))]
            for row, a, b in zip(*(column.tolist() for column in _runs(np.cumsum(edges[:-1]) > 0, bounds))):
                hits[row] += [a - int(bounds[row]), b - int(bounds[row])]
            names = [set(found) for found in batch.column("items").to_pylist()]
            rows, items = tests.items(np.searchsorted(bounds, first, "right") - 1, phrase)
            for row, item in zip(rows.tolist(), items.tolist()):
                names[row].add(tests.names[item])
            text = batch.column("text")
            columns = {
                "text": pc.if_else(pa.array([bool(h) for h in hits], pa.bool_()), text, None) if last else text,
                "n_words": pa.array(np.diff(bounds)), "hits": pa.array(hits, pa.list_(pa.int32())),
                "items": pa.array([sorted(found) for found in names], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([columns.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return map_batches(docs, run, docs.schema)


def _with_spans(docs: DataFrame) -> DataFrame:
    """Hit words as spans of code points; only texts with any are read again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[dict[str, int]]] = []
            for text, hits in zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist()):
                places = [match.span() for match in WORD.finditer(text)] if hits else []
                spans.append([{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(hits[::2], hits[1::2])])
            hit = [sum(hits[1::2]) - sum(hits[::2]) for hits in batch.column("hits").to_pylist()]
            columns = [
                batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()), batch.column("items"),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, run, f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")


def find_test_passages(docs: DataFrame, tests: DataFrame, window: int = 10) -> DataFrame:
    """Passages of test items in documents: (doc_id, n_words, n_hit, items, spans), a row per document row.

    ``docs`` needs doc_id and text, ``tests`` item_id and text. A passage is ``window`` words that follow each
    other in an item, or all words of a shorter item; case and punctuation don't count. ``n_hit`` counts the
    document's words inside any passage, ``items`` names the items (as text, in order) and ``spans`` gives the
    merged passages as code points, end exclusive. Null and empty texts have no words. Items that repeat an
    item_id count once; one without item_id is named by an empty text. Without tests nothing is hit.
    """
    tests = tests.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, math.ceil((tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / TEST_BYTES))
    found = docs.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items")
    )
    for part in range(parts):
        found = stored(found, "test-passages") if part else found
        found = _scan(found, tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow(), window, last=part == parts - 1)
    return _with_spans(found)
