"""Packing documents into sequences of fixed length by concatenating and cutting.

The first pass writes every document's token ids with its place among the tokens of its own task.
The tasks' totals, added up, give each task's place in the whole. The second pass moves every document
there and cuts it where a sequence ends. Only the last sequence is not full.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import map_batches, stored

#: The split pattern of byte-level BPE vocabularies of this kind.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
#: All characters that the split pattern takes for blanks.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

_BATCH_BYTES = 8_000_000
_TOKENS_SCHEMA = "doc_id long, task int, start_in_task long, n_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def vocabulary(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a vocabulary file, read once where the job starts; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def load_encoding(ranks_file: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from lines of base64 token and rank. The end-of-text mark has the next free id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text. The split pattern gives up on very long runs of blanks, which are then cut out first.

    Such a run is one piece for the byte pairs, but for its last character, which belongs to what follows.
    """
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:
        ids, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            followed = run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end())
            end = run.end() - 1 if followed else run.end()
            ids += encoding.encode(text[start : run.start()], allowed_special="all")
            ids += encoding._encode_single_piece(text[run.start() : end].encode())
            start = end
        return ids + encoding.encode(text[start:], allowed_special="all")


def tokenize(docs: DataFrame, ranks_file: bytes, separator_id: int = 0) -> DataFrame:
    """Token ids of every document, each followed by the separator, with their place in the task that made them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        task, start = TaskContext.get().partitionId(), 0
        rows: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _TOKENS_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encode_text(encoding, text.as_py() or "")
                ids.append(separator_id)
                packed = np.array(ids, dtype="<u2" if encoding.n_vocab <= 2**16 else "<u4").tobytes()
                rows.append((doc_id.as_py(), task, start, len(ids), packed))
                start += len(ids)
                size += len(packed)
                if size > _BATCH_BYTES:
                    yield flush()
                    rows, size = [], 0
        if rows:
            yield flush()

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, _TOKENS_SCHEMA)


def pack_documents(docs: DataFrame, ranks_file: bytes, sequence_tokens: int = 1024, separator_id: int = 0) -> DataFrame:
    """Pieces of documents in gapless sequences of ``sequence_tokens`` ids.

    ``docs`` needs doc_id and text. Returns doc_id, start (ids of the document before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens (with the separator), sequence_id and
    offset (place in the sequence). A null or empty text is its separator alone; repeated rows are
    packed each; no rows give no rows.
    """
    tokens = stored(tokenize(docs, ranks_file, separator_id), "pack-tokens")
    # One row per task of the first pass.
    totals = tokens.groupBy("task").agg(F.max(F.col("start_in_task") + F.col("n_tokens")).alias("n")).collect()
    bases = np.zeros(max((row["task"] for row in totals), default=0) + 2, dtype=np.int64)
    for row in totals:
        bases[row["task"] + 1] = row["n"]
    bases = np.cumsum(bases)
    narrow = load_encoding(ranks_file).n_vocab <= 2**16

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _PIECES_SCHEMA.split(", ")]
        for batch in batches:
            pieces: list[tuple] = []
            size = 0
            for doc_id, task, local, total, packed in zip(*(batch.column(i).to_pylist() for i in range(5))):
                ids = np.frombuffer(packed, "<u2" if narrow else "<u4").astype("<u4")
                place, start = int(bases[task]) + local, 0
                while start < total:
                    offset = (place + start) % sequence_tokens
                    length = min(total - start, sequence_tokens - offset)
                    own = ids[start : start + length].tobytes()
                    pieces.append((doc_id, start, length, own, total, (place + start) // sequence_tokens, offset))
                    start += length
                    size += len(own)
                if size > _BATCH_BYTES:
                    yield _pieces(pieces, names)
                    pieces, size = [], 0
            if pieces:
                yield _pieces(pieces, names)

    return map_batches(tokens, run, _PIECES_SCHEMA)


def _pieces(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
