"""Removal of word passages that repeat earlier text, found by level-wise doubling.

Windows are compared at a short length first. Only a window whose two halves both repeat is
compared at twice that length, so each level looks at fewer windows, until none is left or
the wanted length is reached. Documents are dealt into blocks of bounded size; each block
sends every distinct window key once, so a passage shared by a third of the corpus costs one
message per block, and gets back one bit per key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import blocks, corpus
from cartwheel.llm.wordkeys import SPACE, Texts, covered, strings

BLOCK_BYTES = 2_000_000
BUCKET_BYTES = 16_000_000  # text whose windows meet in one bucket
SHORTEST = 8  # no level starts below this many words


def levels(window: int) -> list[int]:
    """Window lengths from the shortest level up to `window`, each at most twice the one before."""
    out = [window]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key; rises with the key, so sorted keys are sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


class _Block:
    """The texts of one block in document order, with the windows that may repeat at a level."""

    def __init__(self, table: pa.Table):
        table = table.take(pc.sort_indices(table, [("id", "ascending"), ("tie", "ascending")], null_placement="at_start"))
        self.ids = table["id"]
        ids = np.where(self.ids.is_null(), np.iinfo(np.int64).min, self.ids.fill_null(0).to_numpy())
        ties = table["tie"].to_numpy()
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (ties[1:] != ties[:-1])
        self.document = np.cumsum(new) - 1  # repeated rows are one document
        self.order = np.stack([ids[new], ties[new]])
        self.texts = Texts(table["text"])
        self.texts.find_words()

    def candidates(self, length: int, half: int, repeated: np.ndarray | None) -> None:
        """Windows of `length` words; after the first level, those whose halves both repeat."""
        self.at, self.keys = self.texts.word_windows(length)
        if repeated is not None:
            both = repeated[self.at] & repeated[self.at + length - half]
            self.at, self.keys = self.at[both], self.keys[both]
        self.distinct, self.first, self.which = np.unique(self.keys, return_index=True, return_inverse=True)

    def repeats(self, elsewhere: np.ndarray) -> np.ndarray:
        """Per word, whether a candidate that starts there occurs more than once."""
        again = elsewhere | (np.bincount(self.which, minlength=len(self.distinct)) > 1)
        out = np.zeros(len(self.texts.words) + 1, bool)
        out[self.at[again[self.which]]] = True
        return out

    def place(self) -> tuple[np.ndarray, np.ndarray]:
        """Document and word number in it of every candidate."""
        row = np.searchsorted(self.texts.first, self.at, side="right") - 1
        return self.document[row], self.at - self.texts.first[row]


def _replay(table: pa.Table, lengths: list[int], replies: list[pa.Table]) -> _Block:
    """The block with its candidates at the level after the last reply."""
    block, repeated = _Block(table), None
    for level, length in enumerate(lengths[:len(replies) + 1]):
        block.candidates(length, lengths[level - 1], repeated)
        if level < len(replies):
            repeated = block.repeats(_bits(replies[level]))
    return block


def _bits(reply: pa.Table) -> np.ndarray:
    rows = sorted(zip(reply["bucket"].to_pylist(), reply["n"].to_pylist(), reply["bits"].to_pylist()))
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for _, n, b in rows)])


def _by_level(table: pa.Table, levels_done: int) -> list[pa.Table]:
    level = table["level"].to_numpy()
    return [table.filter(pa.array(level == i)) for i in range(levels_done)]


MESSAGE = "bucket int, block int, keys binary, document binary, documents binary"
REPLY = "block int, level int, bucket int, n int, bits binary"


def _messages(block: _Block, number: int, buckets: int, last: bool) -> pa.Table:
    fields = {"bucket": pa.int32(), "block": pa.int32(), "keys": pa.binary(), "document": pa.binary(), "documents": pa.binary()}
    rows = {name: [] for name in fields}
    bucket = _bucket(block.distinct, buckets)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    document = block.place()[0][block.first]
    for low, high in zip(edges, [*edges[1:], len(bucket)]):
        keys = block.distinct[low:high]
        there, index = np.unique(document[low:high], return_inverse=True) if last else (np.zeros(0, int), np.zeros(0))
        for name, value in (("bucket", int(bucket[low])), ("block", number),
                            ("keys", keys.tobytes() if last else keys.astype(np.uint32).tobytes()),
                            ("document", index.astype(np.uint32).tobytes()),
                            ("documents", np.ascontiguousarray(block.order[:, there]).tobytes())):
            rows[name].append(value)
    return pa.table(rows, schema=pa.schema(list(fields.items())))


def _answer(table: pa.Table, level: int, last: bool) -> pa.Table:
    """For each key of each block: does another block hold it or, at the last level, hold it earlier?"""
    kind = np.uint64 if last else np.uint32
    keys = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
    sizes, joined = [len(x) for x in keys], np.concatenate(keys)
    if last:
        order = []
        for index, documents in zip(table["document"].to_pylist(), table["documents"].to_pylist()):
            order.append(np.frombuffer(documents, np.int64).reshape(2, -1)[:, np.frombuffer(index, np.uint32)])
        ids, ties = np.concatenate(order, axis=1)
        by = np.lexsort((ties, ids, joined))
        found = np.zeros(len(joined), bool)
        found[by[1:]] = joined[by[1:]] == joined[by[:-1]]
    else:
        by = np.argsort(joined)
        same = joined[by[1:]] == joined[by[:-1]]
        found = np.zeros(len(joined), bool)
        found[by[1:]] = same
        found[by[:-1]] |= same
    parts = np.split(found, np.cumsum(sizes)[:-1])
    n = len(sizes)
    return pa.table({"block": table["block"], "level": pa.array([level] * n, pa.int32()), "bucket": table["bucket"],
                     "n": pa.array(sizes, pa.int32()), "bits": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})


def _kept(table: pa.Table, lengths: list[int], replies: list[pa.Table]) -> pa.Table:
    block = _replay(table, lengths, replies[:-1])
    earlier_elsewhere = _bits(replies[-1])
    document, start = block.place()
    first = block.first[block.which]
    later = earlier_elsewhere[block.which] | (document != document[first]) | (start != start[first])
    texts = block.texts
    gone = covered(len(texts.words), block.at[later], block.at[later] + lengths[-1])
    row = np.repeat(np.arange(len(texts.first) - 1), np.diff(texts.first))
    kept = np.flatnonzero(~gone)
    followed = np.append(row[kept][1:] == row[kept][:-1], False)[:len(kept)]  # by a kept word of its text
    mask = covered(len(texts.data), texts.starts[kept], texts.ends[kept] + followed)
    data = np.where(SPACE[texts.data], 32, texts.data).astype(np.uint8)[mask]
    ends = np.concatenate([[0], np.cumsum(mask)])[texts.bounds[1:]]
    counts = np.bincount(row, minlength=len(block.ids)), np.bincount(row[gone], minlength=len(block.ids))
    return pa.table({"id": block.ids, "text": strings(data, ends), "n_words": counts[0].astype(np.int64),
                     "n_removed": counts[1].astype(np.int64)})


def _round(lengths: list[int], level: int, buckets: int):
    """The functions by which blocks ask about their windows of one level, and buckets answer."""
    last = level == len(lengths) - 1

    def ask_first(table):
        return _messages(_replay(table, lengths, []), table["block"][0].as_py(), buckets, last)

    def ask_again(table, replies):
        block = _replay(table, lengths, _by_level(replies, level))
        return _messages(block, table["block"][0].as_py(), buckets, last)

    def answer(table):
        return _answer(table, level, last)

    return (ask_again if level else ask_first), answer


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word covered by a `window`-word passage that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document; all
    windows are judged on the texts as given. Returns one row per input row: id, text (kept
    words joined by one space), n_words and n_removed. Ids are whole numbers.

    A null or empty text gives an empty text and zeros. A null id counts as the smallest.
    Rows equal in id and text are one document and get equal results; different texts of one
    id are ordered by a hash of the text. Other columns are ignored, whatever their names.
    """
    texts = corpus(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    dealt, total = blocks(texts, BLOCK_BYTES)
    buckets = total // BUCKET_BYTES + 1
    lengths = levels(window)
    by_block, replies = dealt.groupBy("block"), None
    for level in range(len(lengths)):
        ask, answer = _round(lengths, level, buckets)
        asked = (by_block.applyInArrow(ask, MESSAGE) if replies is None
                 else by_block.cogroup(replies.groupBy("block")).applyInArrow(ask, MESSAGE))
        answered = asked.groupBy("bucket").applyInArrow(answer, REPLY)
        replies = answered if replies is None else replies.unionByName(answered)

    def keep(table, reply):
        return _kept(table, lengths, _by_level(reply, len(lengths)))

    kept = by_block.cogroup(replies.groupBy("block")).applyInArrow(
        keep, "id long, text string, n_words long, n_removed long")
    return kept.withColumnRenamed("id", id_col)


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without their repeated 20-word passages: word counts and a digest of the kept text."""
    kept = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
