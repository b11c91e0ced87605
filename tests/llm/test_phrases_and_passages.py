"""Test passages, frequent phrases and ranked search against brute force on small made-up rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import collocations, decontamination, ranked_search
from tripmart.llm.phrase_index import PhraseIndex

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DOCS = "doc_id long, text string, lang string, items string, hits string, score string"
TERMS = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
ODD_TEXTS = [None, "", " \t\n", "!?", "one", "One two", "é ü-漢字 🎉\x1cx", "long " * 30_000]


def lower(text):
    return (text or "").translate(str.maketrans(UPPER, LOWER))


def sentences(seed, n, vocabulary=30):
    rng = random.Random(seed)
    return "".join(f"{'W' if rng.random() < 0.1 else 'w'}{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}{rng.choice([' ', ' ', ' ', '  ', ', ', '. '])}" for _ in range(n))


def documents(spark, texts, langs=("en", "de", None)):
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def test_phrase_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 40, 50)
    pieces = [rng.integers(1, 4, n) for n in lengths]
    text = np.concatenate([np.append(p, 0) for p in pieces])
    index = PhraseIndex(text, lengths)
    phrases = np.array([np.append(rng.integers(1, 5, n), np.zeros(6 - n, int)) for n in rng.integers(1, 7, 200)])
    low, high = index.find(phrases)
    for phrase, a, b in zip(phrases, low, high):
        wanted = phrase[phrase > 0][::-1]
        places = [i for i in range(len(text) - len(wanted) + 1) if np.array_equal(text[i : i + len(wanted)], wanted)]
        assert sorted(index.locate(np.arange(a, b))) == places


@pytest.mark.parametrize("test_bytes", [decontamination.TEST_BYTES, 200])
def test_passages_match_brute_force(spark, monkeypatch, test_bytes):
    monkeypatch.setattr(decontamination, "TEST_BYTES", test_bytes)
    items = [(i, sentences(i, n)) for i, n in enumerate([12, 25, 10, 9, 3, 1, 0, 14, 14])] + [(7, sentences(90, 11)), (None, sentences(91, 12)), (20, None), (21, "one"), (22, "...")]
    texts = [*ODD_TEXTS]
    for i in range(60):
        part = re.findall(r"\S+", items[i % 11][1] or "") or ["x"]
        texts.append(sentences(i + 500, i) + " ".join(part[i % 3 :]) + " zz " + sentences(i + 900, 60) + (items[(i * 7) % 11][1] or "").upper())
    found = decontamination.find_test_passages(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"), window=10).collect()
    windows = collections.defaultdict(set)
    for item, text in items:
        words = re.findall(TERMS, lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add("" if item is None else str(item))
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        words = re.findall(TERMS, lower(text))
        hit, names = set(), set()
        for i in range(len(words)):
            for size in range(1, 11):
                if i + size <= len(words) and tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(words[i : i + size])]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
        cut = [w for a, b in row["spans"] for w in re.findall(TERMS, lower(text[a:b]))]
        assert cut == [w for i, w in enumerate(words) if i in hit]


def test_passages_of_empty_tables(spark):
    docs, tests = documents(spark, ["one two", None]), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert decontamination.find_test_passages(docs.limit(0), tests).count() == 0
    assert [r["n_hit"] for r in decontamination.find_test_passages(docs, tests.limit(0)).collect()] == [0, 0]


def phrases_by_brute_force(texts, langs, support, longest, top):
    count, total = collections.Counter(), collections.Counter()
    for text, lang in zip(texts, langs):
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    count[lang, tuple(words[i : i + size])] += 1
    frequent = {key: a for key, a in count.items() if a >= support and len(key[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), f in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f >= frequent[lang, p[i:j]]}
    rows = collections.defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, _, l, r = min((1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k, count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
            rows[lang].append((-score, -a, " ".join(p).encode(), l, r, total[lang]))
    return {(lang, i + 1, p.decode(), -a, l, r, n, -score) for lang, own in rows.items() for i, (score, a, p, l, r, n) in enumerate(sorted(own)[:top])}


@pytest.mark.parametrize("support", [4, 60])
def test_phrases_match_brute_force(spark, support):
    texts = [*ODD_TEXTS, *(sentences(i, 40 + i) + "é Set of Words here " * (i % 4) for i in range(150)), *[sentences(7, 90)] * 40]
    docs = documents(spark, texts)
    langs = [("en", "de", "und")[i % 3] for i in range(len(texts))]
    found = collocations.mine_phrases(docs, support, top=50).collect()
    wanted = phrases_by_brute_force(texts, langs, support, 5, 50)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 5


def test_phrases_that_the_sample_misses(spark, monkeypatch):
    """Without any proposal, further passes still find all phrases."""
    monkeypatch.setattr(collocations, "SAMPLE", 0.0)
    texts = [sentences(i % 9, 60) for i in range(60)]
    found = collocations.mine_phrases(documents(spark, texts, langs=("en",)), 20, top=100).collect()
    assert {tuple(r) for r in found} == phrases_by_brute_force(texts, ["en"] * 60, 20, 5, 100)


def test_phrases_that_share_bits_are_counted_in_one_pass_each(monkeypatch):
    monkeypatch.setattr(collocations, "KNOWN_BITS", 2**10)
    rng = np.random.default_rng(5)
    vocabulary = rng.integers(0, 2**63, 40, dtype=np.uint64)
    words, pieces = collocations._sized(vocabulary[np.repeat(rng.integers(0, 40, 800), rng.integers(1, 7, 800))], 1), np.zeros(10_000, int)
    before = rng.integers(0, 256, 2**7, dtype=np.uint8)
    known = before | rng.integers(0, 256, 2**7, dtype=np.uint8)

    def counted(known, before):
        return collections.Counter(np.concatenate([phrases for phrases, _, _ in collocations._longer_phrases(words, pieces, known, before, 5)]).tolist())

    assert counted(before, None) + counted(known, before) == counted(known, None)


def test_phrases_are_described_when_rows_change_their_order(spark, monkeypatch):
    texts = [sentences(i, 60) for i in range(40)]
    docs = documents(spark, texts, langs=("en",)).repartition(3, F.rand())
    assert {tuple(r) for r in collocations.mine_phrases(docs, 20, top=100).collect()} == phrases_by_brute_force(texts, ["en"] * 40, 20, 5, 100)


def test_phrases_of_empty_tables(spark):
    assert collocations.mine_phrases(documents(spark, ["a b"]).limit(0)).count() == 0
    assert collocations.mine_phrases(documents(spark, [None, ""])).count() == 0


@pytest.mark.parametrize("query_bytes, shard_docs", [(ranked_search.QUERY_BYTES, 16_384), (150, 50)])
def test_ranking_matches_all_scores(spark, monkeypatch, query_bytes, shard_docs):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard_docs)
    texts = [*ODD_TEXTS, *(sentences(i % 170, 5 + i % 70, vocabulary=200) for i in range(400))]
    items = [(f"i{i}", sentences(i + 40, 3 + i, vocabulary=200)) for i in range(20)] + [(None, "w1 w2"), ("i3", "w150 w150"), ("none", None), ("odd", "missing words"), ("é", "É é one")]
    found = ranked_search.rank_documents(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), k=7).collect()
    counts = [collections.Counter(re.findall(TERMS, lower(t))) for t in texts]
    documents_n, length = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    df = collections.Counter(w for c in counts for w in c)
    terms = collections.defaultdict(set)
    for item, text in items:
        terms[item] |= set(re.findall(TERMS, lower(text)))
    wanted = set()
    for item, own in terms.items():
        scores = []
        for i, c in enumerate(counts):
            m = 10 + 90 * sum(c.values()) * documents_n // length
            score = sum(math.floor(1000 * math.log((2 * documents_n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in own if c[w])
            scores += [(-score, i)] if score else []
        wanted |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7])}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_ranking_of_empty_tables(spark):
    docs, items = documents(spark, ["one two", None]), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
