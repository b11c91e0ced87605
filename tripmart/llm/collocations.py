"""Mining phrases that occur often, and scoring how strongly their words belong together.

Frequent phrases are found by sampling, after Toivonen. A sample of the texts, mined with a lower threshold,
proposes phrases. One pass over all texts then counts these and their negative border: each phrase that was not
proposed although its first words and its last words were. If a phrase of the border turns out to be frequent,
longer ones may be too, and a further pass counts the border of what is known by then, until no pass finds
more. So the sample decides how many passes are needed, and nothing else.

Phrases are counted by hashes. The known ones are a bit each in a table of fixed size; where two share a bit,
some phrases more are counted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.hashing import byte_values, mix, text_slices, word_hashes, word_starts
from tripmart.llm.tables import map_batches, stored

#: Bytes that end a piece of text. No phrase reaches over them.
PIECE_ENDS = np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)
#: Share of the texts that proposes phrases.
SAMPLE = 1 / 8
#: Bits that tell which phrases are known.
KNOWN_BITS = 2**25
#: Last bits of a phrase's hash that hold its number of words.
SIZE_BITS = 3
#: How a phrase and its run of texts are shifted to give the two bits that mark the pair.
RUN_SHIFTS = ((3, 0), (31, 17))

_ENDS = np.zeros(256, dtype=bool)
_ENDS[PIECE_ENDS] = True
_VALUES = byte_values(np.append(PIECE_ENDS, np.frombuffer(b" \t", np.uint8)))
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _is_known(known: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    return _is_set(known, phrases >> np.uint64(SIZE_BITS))


def _is_set(known: np.ndarray, places: np.ndarray) -> np.ndarray:
    place = places & np.uint64(KNOWN_BITS - 1)
    return (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _known_bits(phrases: DataFrame) -> np.ndarray:
    """The table of known phrases."""
    return _bits(phrases.select(F.shiftright("phrase", SIZE_BITS).alias("place")))


def _bits(places: DataFrame) -> np.ndarray:
    """A table with a bit for each place, put together from a row per 32,768 bits of it."""
    bit = F.pmod("place", F.lit(KNOWN_BITS)) + 1  # the bitmap functions count from 1
    rows = places.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    known = np.zeros(KNOWN_BITS // 8, np.uint8)
    for row in rows:
        own = np.frombuffer(bytes(row["bits"]), np.uint8)
        known[(row["part"] - 1) * len(own) : row["part"] * len(own)] = own
    return known


def _sized(hashes: np.ndarray, size: int) -> np.ndarray:
    """Phrases by hash, with their number of words in the last bits."""
    return hashes >> np.uint64(SIZE_BITS) << np.uint64(SIZE_BITS) | np.uint64(size)


def _language_keys(langs: pa.Array) -> np.ndarray:
    """Each row's language as a phrase of no words, which makes a phrase another one in each language."""
    names = langs.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names.dictionary.to_pylist()]
    return _sized(np.array(keys, np.uint64)[names.indices.to_numpy()], 0)


def _words(batch: pa.RecordBatch, languages: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(words, the piece of each, the row of each, bytes, row offsets) for runs of a batch's rows."""
    with np.errstate(over="ignore"):
        for first, end, data, offsets in text_slices(batch.column("text")):
            words, bounds = word_hashes(data, offsets, _VALUES)
            rows = np.repeat(np.arange(first, end), np.diff(bounds))
            pieces = np.cumsum(_ENDS[data])[word_starts(_VALUES[data] != 0, offsets)] + rows if len(words) else rows
            yield _sized(mix(words + languages[rows]), 1), pieces, rows, data, offsets


def _longer_phrases(
    words: np.ndarray, pieces: np.ndarray, known: np.ndarray, before: np.ndarray | None, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(phrase, head, tail) of each phrase of two and more words whose head and tail are known, size by size.

    Head and tail are the phrase without its last and its first word. Phrases whose head and tail were
    both known ``before`` are left out.
    """
    phrases, new = words, _is_known(known, words)
    old = np.zeros_like(new) if before is None else _is_known(before, words)
    for size in range(2, longest + 1):
        at = np.flatnonzero(new[:-1] & new[1:])
        at = at[at + size <= len(words)]
        at = at[pieces[at] == pieces[at + size - 1]]
        with np.errstate(over="ignore"):
            longer = _sized(mix(phrases[at] * _NEXT + words[at + size - 1]), size)
        fresh = ~(old[at] & old[at + 1])
        yield longer[fresh], phrases[at[fresh]], phrases[at[fresh] + 1]
        # Where it shares a bit, a phrase can look known before without having been counted.
        is_known, was_known = _is_known(known, longer), ~fresh if before is None else ~fresh & _is_known(before, longer)
        phrases, new, old = np.zeros_like(words), np.zeros_like(new), np.zeros_like(old)
        phrases[at], new[at], old[at] = longer, is_known, was_known


def _run_of_texts(words: np.ndarray) -> np.uint64:
    """A hash of the words that are read together, by which a phrase is found again in one place only."""
    return mix(np.add.reduce(words, keepdims=True))[0]


def _count(docs: DataFrame, known: np.ndarray, before: np.ndarray | None, longest: int) -> DataFrame:
    """(phrase, n, run) of known phrases and their border, without those that an earlier pass counted.

    A pass with nothing ``before`` it also counts all single words, and the words of each language
    as a phrase of no words. ``run`` is one of the runs of texts that hold the phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, before))  # 4 MB each

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = shared.value
        for batch in batches:
            languages = _language_keys(batch.column("lang"))
            for words, pieces, rows, _, _ in _words(batch, languages):
                found = [phrases for phrases, _, _ in _longer_phrases(words, pieces, known, before, longest)]
                phrases, counts = np.unique(np.concatenate(found if before is not None else [words, *found]), return_counts=True)
                if before is None and len(words):
                    totals = np.bincount(rows - rows[0])
                    phrases = np.concatenate((phrases, languages[rows[0] : rows[0] + len(totals)]))
                    counts = np.concatenate((counts, totals))
                here = np.full(len(phrases), _run_of_texts(words)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(counts.astype(np.int64)), pa.array(here)], ["phrase", "n", "run"])

    return map_batches(docs, run, "phrase long, n long, run long").groupBy("phrase").agg(F.sum("n").alias("n"), F.max("run").alias("run"))


def _size() -> Column:
    return F.col("phrase").bitwiseAND(F.lit(2**SIZE_BITS - 1))


def _frequent(docs: DataFrame, support: int, longest: int, known: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """(phrase, n, run) of all phrases that occur at least ``support`` times, and the table of known phrases with them."""
    found, before = None, None
    while True:
        counted = stored(_count(docs, known, before, longest).where((F.col("n") >= support) | (_size() == 0)), "phrases")
        found = counted if found is None else found.unionByName(counted)
        frequent = _known_bits(counted.where(_size() < longest))
        if not (frequent & ~known).any():
            return found, _known_bits(found)
        before, known = known, known | frequent


def _described(docs: DataFrame, found: DataFrame, known: np.ndarray, longest: int, anywhere: bool = False) -> DataFrame:
    """(phrase, head, tail, text, lang) of the found phrases, each read in its own run of texts, or ``anywhere``.

    Only single words have a text; they and languages have a lang. If rows come in another order
    than when they were counted, runs differ and phrases can be missing.
    """
    places = [F.shiftright("phrase", shift).bitwiseXOR(F.shiftright("run", turn)) for shift, turn in RUN_SHIFTS]
    own = _bits(found.select(F.explode(F.array(*places)).alias("place")))
    shared = docs.sparkSession.sparkContext.broadcast((known, own))  # 4 MB each
    names = ["phrase", "head", "tail", "text", "lang"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = shared.value

        def new(phrases: np.ndarray, here: np.int64) -> tuple[pa.Array, np.ndarray]:
            """Those of the phrases that are described here, and where they first occur."""
            at = np.flatnonzero(_is_known(known, phrases))
            for shift, turn in () if anywhere else RUN_SHIFTS:
                at = at[_is_set(own, (phrases[at].view(np.int64) >> shift ^ here >> turn).view(np.uint64))]
            found, first = np.unique(phrases[at], return_index=True)
            return pa.array(found.view(np.int64)), at[first]

        for batch in batches:
            langs = batch.column("lang")
            languages = _language_keys(langs)
            for words, pieces, rows, data, offsets in _words(batch, languages):
                if not len(words):
                    continue
                here = _run_of_texts(words).view(np.int64)
                inside = _VALUES[data] != 0
                sizes = np.add.reduceat(inside, word_starts(inside, offsets), dtype=np.int64)
                letters = np.frombuffer(data[inside].tobytes().lower(), np.uint8)  # A-Z only, as these are bytes
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                texts = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
                found, first = new(words, here)
                none = pa.nulls(len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([found, none, none, texts.take(pa.array(first)).cast(pa.string()), langs.take(pa.array(rows[first]))], names)
                for phrases, head, tail in _longer_phrases(words, pieces, known, None, longest):
                    found, first = new(phrases, here)
                    parts, none = [pa.array(part[first].view(np.int64)) for part in (head, tail)], pa.nulls(len(found), pa.string())
                    yield pa.RecordBatch.from_arrays([found, *parts, none, none], names)
                found, first = new(languages[rows[0] : rows[-1] + 1], here)
                none = pa.nulls(len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([found, none, none, pa.nulls(len(found), pa.string()), langs.take(pa.array(first + rows[0]))], names)

    described = map_batches(docs, run, "phrase long, head long, tail long, text string, lang string").groupBy("phrase")
    return found.join(described.agg(*(F.min(name).alias(name) for name in names[1:])), "phrase")


def _with_parts(found: DataFrame, longest: int) -> DataFrame:
    """Phrases of two and more words with their texts, and the counts of their first and last words at every cut."""
    none = F.array().cast("array<long>")
    level = found.where(_size() == 1).select("phrase", "n", "lang", "text", F.col("text").alias("last"), none.alias("firsts"), none.alias("lasts"))
    phrases = None
    for size in range(2, longest + 1):
        head = level.select(F.col("phrase").alias("head"), "lang", "text", "firsts", F.col("n").alias("head_n"))
        tail = level.select(F.col("phrase").alias("tail"), "last", "lasts", F.col("n").alias("tail_n"))
        longer = found.where(_size() == size).drop("text", "lang").join(head, "head").join(tail, "tail")
        level = stored(
            longer.select(
                "phrase", "n", "lang", F.concat_ws(" ", "text", "last").alias("text"), "last", F.concat("firsts", F.array("head_n")).alias("firsts"),
                F.concat(F.array("tail_n"), "lasts").alias("lasts"),
            ),
            "phrase-texts",
        )
        phrases = level if phrases is None else phrases.unionByName(level)
    return phrases


def mine_phrases(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` needs text and lang; a null lang is ``und``. Words are what spaces and tabs separate, with A-Z
    as a-z, and no phrase reaches over a line end or one of ``.,;:!?``. A phrase of 2 to ``longest`` words (7 at most)
    that occurs ``a`` >= ``support`` times is cut in two where score = 1000 * a * n / (l * r) is least: ``l`` and
    ``r`` count the two parts, ``n`` all words of the language. Of equal cuts the first counts. A phrase that only
    occurs inside a longer one is left out. The ``top`` phrases by score, then count, then text are returned.
    Null and empty texts have no words, and repeated rows count as often as they occur.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    expected = support * SAMPLE
    nothing = np.zeros(KNOWN_BITS // 8, np.uint8)
    sample = stored(docs.sample(SAMPLE, seed=1), "phrase-sample")
    _, proposed = _frequent(sample, max(2, math.floor(expected - 2 * math.sqrt(expected))), longest, nothing)
    found, known = _frequent(docs, support, longest, proposed)
    described = stored(_described(docs, found, known, longest), "phrases-described")
    missing = found.join(described, "phrase", "left_anti")
    if not missing.isEmpty():
        described = described.unionByName(stored(_described(docs, missing, known, longest, anywhere=True), "phrases-described"))
    found = described
    totals = found.where(_size() == 0).select("lang", F.col("n").alias("all_words"))
    phrases = _with_parts(found, longest)
    longer = found.where(_size() > 2)
    around = longer.select(F.col("head").alias("phrase"), "n").unionByName(longer.select(F.col("tail").alias("phrase"), "n"))
    around = around.groupBy("phrase").agg(F.max("n").alias("around"))
    whole = phrases.join(around, "phrase", "left").where("around is null or around < n").join(totals, "lang")

    def cut(first: Column, place: Column) -> Column:
        last = F.get("lasts", place)
        score = F.expr("cast(1000 * cast(n as decimal(16, 0)) as decimal(19, 0)) * cast(all_words as decimal(19, 0))")
        parts = first.cast("decimal(19, 0)") * last.cast("decimal(19, 0)")
        return F.struct(F.call_function("div", score, parts).alias("score"), place.alias("place"), first.alias("l"), last.alias("r"))

    scored = whole.withColumn("cut", F.array_min(F.transform("firsts", cut)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "text")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score"
    )
