"""Packing of tokenized documents into training sequences of one length (harmonic packing).

A document is cut into pieces whose lengths are the sequence length divided by 1, 2, 3, ...
A sequence of class k takes exactly k pieces of class k, so every task fills its own
sequences without knowing of the others. What is shorter than the smallest class is laid end
to end. The few pieces left in unfinished sequences are gathered and laid end to end too.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import corpus, stored
from cartwheel.llm.token_counts import WordSplitter
from cartwheel.llm.wordkeys import BYTE_VALUES, Texts, running, small_parts, window_keys

SEQUENCE = 2048
END = 1  # token id that closes a document
CLASSES = 32
IDS_KEPT = 10_000_000  # token ids of words that a task remembers


class Tokens(WordSplitter):
    """Token ids of texts; the ids of words seen before are remembered, found by the word's key."""

    def __init__(self, path: str):
        super().__init__(path)
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where a key's ids lie

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Add the ids of words with new keys, given in order."""
        found = self.tokens_of(words)
        count = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(count) - count)
        self.keys, self.count = np.insert(self.keys, at, keys), np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, count.sum())])

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        if len(self.ids) > IDS_KEPT:
            self.forget()
        texts = Texts(column)
        starts = self.words(texts)
        ends = np.append(starts[1:], len(texts.data))[:len(starts)]
        keys, sample, which = np.unique(window_keys(running(BYTE_VALUES[texts.data]), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys)
        self.learn(keys[new], [texts.data[starts[i]:ends[i]].tobytes() for i in sample[new]])
        at = np.searchsorted(self.keys, keys)[which]
        reach = np.concatenate([[0], np.cumsum(self.count[at])])
        ids = self.ids[np.repeat(self.first[at] - reach[:-1], self.count[at]) + np.arange(reach[-1])]
        bounds = reach[np.searchsorted(starts, texts.bounds[1:])]
        return [np.append(part, np.uint32(END)) for part in np.split(ids, bounds)[:-1]]


PIECE = ("id long, tie long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
FIELDS = [f.split() for f in PIECE.split(", ")]


class _Sequences:
    """Pieces placed into sequences by one task."""

    def __init__(self, task: int):
        self.next, self.rows = task << 32, []
        self.open = {k: [] for k in range(1, CLASSES + 1)}
        self.tail, self.filled = [], 0  # the sequence laid end to end, and its length

    def number(self) -> int:
        self.next += 1
        return self.next

    def close(self, pieces: list[tuple]) -> None:
        number, offset = self.number(), 0
        for piece in pieces:
            self.rows.append((*piece, number, offset))
            offset += piece[3]
        pieces.clear()

    def add(self, doc: int, tie: int, ids: np.ndarray) -> None:
        start, left = 0, len(ids)
        while left >= SEQUENCE // CLASSES:
            k = -(-SEQUENCE // left) if left < SEQUENCE else 1
            while SEQUENCE // k > left:
                k += 1
            size = SEQUENCE // k
            self.open[k].append((doc, tie, start, size, ids[start:start + size].tobytes(), len(ids)))
            if len(self.open[k]) == k:
                self.close(self.open[k])
            start, left = start + size, left - size
        if left:
            self.lay((doc, tie, start, left, ids[start:].tobytes(), len(ids)))

    def lay(self, piece: tuple) -> None:
        """Lay a piece at the end of the open sequence, cut where that is full."""
        doc, tie, start, length, ids, total = piece
        while length:
            size = min(length, SEQUENCE - self.filled)
            self.tail.append((doc, tie, start, size, ids[:4 * size], total))
            start, length, ids, self.filled = start + size, length - size, ids[4 * size:], self.filled + size
            if self.filled == SEQUENCE:
                self.close(self.tail)
                self.filled = 0

    def unfinished(self) -> list[tuple]:
        return [piece for pieces in (*self.open.values(), self.tail) for piece in pieces]

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(FIELDS)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if kind == "binary" else pa.int64())
                                           for c, (_, kind) in zip(columns, FIELDS)], names=[n for n, _ in FIELDS])


def _pack(path: str):
    def pack(batches):
        tokens, sequences = Tokens(path), _Sequences(TaskContext.get().partitionId())
        for batch in batches:
            for part in small_parts(batch, "text"):
                for doc, tie, ids in zip(part["id"].to_pylist(), part["tie"].to_pylist(), tokens.encode(part["text"])):
                    sequences.add(doc, tie, ids)
                yield sequences.batch()
        sequences.rows = [(*piece, None, None) for piece in sequences.unfinished()]
        yield sequences.batch()
    return pack


def _gather(batches):
    """Lay pieces end to end; the last sequence is cut into lengths that are powers of two."""
    sequences = _Sequences((1 << 30) + TaskContext.get().partitionId())
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name, _ in FIELDS[:6])):
            sequences.lay(row)
        yield sequences.batch()
    rest, filled = list(sequences.tail), sequences.filled
    while filled:
        room = 1 << (filled.bit_length() - 1)
        filled -= room
        taken = []
        while room:
            doc, tie, start, length, ids, total = rest.pop(0)
            size = min(length, room)
            taken.append((doc, tie, start, size, ids[:4 * size], total))
            if size < length:
                rest.insert(0, (doc, tie, start + size, length - size, ids[4 * size:], total))
            room -= size
        sequences.close(taken)
    yield sequences.batch()


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all documents, each closed by token 1, and pack them into 2048-token sequences.

    `tokenizer_path` names a byte-level BPE file of the `tokenizers` library, on every machine; by default
    byte_bpe_50k.json in the folder TOKENIZER_DIR. Returns one row per piece: id, start and
    length in its document, ids (unsigned 32-bit little-endian), doc_tokens, sequence_id and
    offset there. Every token lies in exactly one piece. A sequence is full but for at most
    31 tokens, or its length is a power of two.

    A null or empty text is the closing token alone. Repeated rows are packed once each. An
    id may be null. Other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = corpus(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    pieces = stored(texts.mapInArrow(_pack(path), PIECE))
    loose = pieces.filter("sequence_id is null")
    tasks = loose.agg(F.sum("length")).first()[0] or 0
    rest = loose.repartition(tasks // 2_000_000 + 1, "id", "start").mapInArrow(_gather, PIECE)
    packed = pieces.filter("sequence_id is not null").unionByName(rest)
    return packed.drop("tie").withColumnRenamed("id", id_col)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
