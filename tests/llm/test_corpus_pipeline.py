"""The way from documents to packed sequences as a whole, on small made-up rows."""

import random

import numpy as np

import corpus_pipeline
from tripmart.llm.packing import load_encoding, vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long, accepted string, copies string, row string"
WORDS = {
    "en": "the of and to in that with for was his they this have from one had word but what some were when your said there which their time will way".split(),
    "de": "der die und das nicht von sie ist des sich mit dem dass er es ein ich auf eine auch als nach wie im für man aber aus durch wenn".split(),
}


def document(doc_id, text, lang, source):
    return doc_id, text, lang, source, len(text or ""), "a", "b", "c"


def made_up_documents():
    rows = []
    for i in range(90):
        lang = ("en", "de")[i % 2]
        rows.append(document(i, " ".join(random.Random(i).choices(WORDS[lang], k=60)), lang, ("a", "b", None)[i % 3]))
    return rows


def packed_texts(pieces):
    """The texts of all packed documents, in the order of their places in the sequences."""
    ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))])
    ends = np.flatnonzero(ids == 0)
    assert ends[-1] == len(ids) - 1
    return [load_encoding(vocabulary()).decode(part[part != 0].tolist()) for part in np.split(ids, ends[:-1] + 1)]


def test_odd_rows_on_their_way_to_sequences(spark, scratch):
    """Near copies, texts without language and a live secret (made up) don't reach the sequences; other texts do."""
    rows = made_up_documents()
    clean = {r[1] for r in rows}
    first = rows[0][1]
    near = first.rsplit(" ", 1)[0] + " other"
    secret = " ".join(random.Random(200).choices(WORDS["en"], k=60))
    nameless = " ".join(random.Random(201).choices(WORDS["de"], k=60))
    rows += [
        document(100, first, "en", "b"), document(101, near, None, "a"), rows[3], document(102, None, None, None), document(103, "", "en", "a"),
        document(104, "½ ² 12 345", "en", "a"), document(105, f"{secret} token=abcdef123 {secret}", "en", "a"), document(None, nameless, "de", "a"),
    ]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    texts = packed_texts(corpus_pipeline.run(spark, scratch).collect())
    expected = clean | {f"{secret} [SECRET] {secret}", nameless}
    assert set(texts) <= expected
    # The first source by name weighs most, and all of its documents are taken.
    assert {r[1] for r in rows[:90] if r[3] == "a"} | {f"{secret} [SECRET] {secret}", nameless} <= set(texts)


def test_stages_keep_further_columns(spark):
    docs = spark.createDataFrame(made_up_documents(), DOCS)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert set(kept.collect()) == set(docs.collect())


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
