"""Removal of long byte strings that occur more than once, found with run-length indexes.

Every window of `length` bytes belongs to the rarest-looking short string in it (its anchor),
which depends on the window's bytes alone, so equal windows share their anchor. Windows that
follow one another with one anchor form a segment. Two equal windows also share half of what
they hold besides the anchor, before it or after it; segments that share neither half with
another cannot match. The others are dealt out by anchor, equal ones merged to two copies. Each group
gets a Burrows-Wheeler transform compressed to runs, with match lengths sampled at the run
ends; streaming over the text from those samples gives every position's longest match
elsewhere, and with it the windows that repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import corpus, stored
from cartwheel.llm.wordkeys import BYTE_VALUES, Texts, covered, running, small_parts, strings, window_keys

ANCHOR = 24  # bytes
INDEX_BYTES = 1_000_000  # text in one index
SEGMENT = "anchor long, key long, id long, tie long, start long, windows long, before long, after long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every `width` neighbours, by running minima from both ends of fixed blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _segments(length: int):
    half = (length - ANCHOR) // 2  # bytes that a window has before its anchor or after it, at least

    def cut(batches):
        for batch in batches:
            for part in small_parts(batch, "text"):
                texts = Texts(part["text"])
                n = len(texts.data)
                starts = np.zeros(0, np.int64)
                if n >= length:
                    totals = running(BYTE_VALUES[texts.data])
                    at = np.arange(n - ANCHOR + 1)
                    keys = window_keys(totals, at, at + ANCHOR)
                    owner = sliding_least(keys >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64), length - ANCHOR + 1)
                    owner = (owner & np.uint64(0xFFFFFFFF)).astype(np.int64)
                    row = np.searchsorted(texts.bounds, np.arange(len(owner)), side="right") - 1
                    valid = np.arange(len(owner)) + length <= texts.bounds[row + 1]
                    new = valid.copy()
                    new[1:] &= ~valid[:-1] | (owner[1:] != owner[:-1]) | (row[1:] != row[:-1])
                    starts = np.flatnonzero(new)
                    stop = ~valid | new
                    stops = np.append(np.flatnonzero(stop), len(owner))
                    windows = stops[np.searchsorted(stops, starts, side="right")] - starts
                if not len(starts):
                    continue
                rows = pa.array(row[starts])
                anchors, ends = owner[starts], starts + windows + length - 1

                def side(low: np.ndarray, high: np.ndarray) -> pa.Array:
                    inside = (low >= starts) & (high <= ends)
                    keys = window_keys(totals, np.where(inside, low, starts), np.where(inside, high, starts))
                    return pa.array(keys.view(np.int64), mask=~inside)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[anchors].view(np.int64)), pa.array(window_keys(totals, starts, ends).view(np.int64)),
                     part["id"].take(rows), part["tie"].take(rows), pa.array(starts - texts.bounds[row[starts]]),
                     pa.array(windows), side(anchors - half, anchors + ANCHOR), side(anchors, anchors + ANCHOR + half)],
                    names=["anchor", "key", "id", "tie", "start", "windows", "before", "after"])
    return cut


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length of those still tied."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:n + i]
    order, rank = np.argsort(key), np.zeros(n + 1, np.uint64)
    slots, key, length = np.arange(n), key[order], 8
    tied = order
    while len(slots):
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[tied] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))] + 1
        open_ = ~(new[:-1] & new[1:])
        slots, tied = slots[open_], tied[open_]
        key = rank[tied] << np.uint64(32) | rank[np.minimum(tied + length, n)]
        by = np.argsort(key)
        tied, key = tied[by], key[by]
        order[slots] = tied
        length *= 2
    return order


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Positions whose next `length` bytes also start elsewhere in `data`.

    With the suffixes in order, a position's longest match elsewhere is with one of its two
    neighbours. Inside a run of the transform the match is one byte shorter than that of the
    position before it, so only run ends need a comparison; the rest is streamed from them.
    """
    n = len(data)
    order = suffix_order(data)
    transform = data[order - 1]
    whole = order == 0  # the whole text has no byte before it, so it is a run of its own
    change = np.flatnonzero((transform[1:] != transform[:-1]) | whole[1:] | whole[:-1]) + 1
    totals = running(BYTE_VALUES[data])
    longest = np.zeros(n, np.int64)
    for ends, step in ((np.append(0, change), -1), (np.append(change - 1, n - 1), 1)):
        here, there = order[ends], np.clip(ends + step, 0, n - 1)
        other = order[there]
        # A match shorter than a window stays so; only longer ones are measured.
        may = (there != ends) & (np.maximum(here, other) + length <= n)
        a, b = here[may], other[may]
        same = window_keys(totals, a, a + length) == window_keys(totals, b, b + length)
        a, b = a[same], b[same]
        low, high = np.full(len(a), length), n - np.maximum(a, b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = window_keys(totals, a, a + middle) == window_keys(totals, b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        reach = np.zeros(n, np.int64)
        reach[a] = a + low
        sampled = np.zeros(n, np.int64)
        sampled[here] = here
        longest = np.maximum(longest, reach[np.maximum.accumulate(sampled)] - np.arange(n))
    return longest >= length


def _index(length: int):
    def spans(table: pa.Table) -> pa.Table:
        """Byte ranges of each segment that repeat elsewhere in the group."""
        texts = [np.frombuffer(x, np.uint8) for x in table["bytes"].to_pylist()]
        copies = table["copies"].to_numpy()
        parts, starts, size = [], np.zeros(len(texts), np.int64), 0
        for number, which in enumerate([*range(len(texts)), *np.flatnonzero(copies > 1)]):
            # 0xFF never occurs in UTF-8; with the number after it, no match passes a segment's end.
            end = np.array([255, *(number // 250**k % 250 + 1 for k in range(4))], np.uint8)
            if number < len(texts):
                starts[number] = size
            parts += [texts[which], end]
            size += len(texts[which]) + 5
        repeats = repeated_windows(np.concatenate(parts), length)
        rows = []
        for i, (low, text) in enumerate(zip(starts, texts)):
            flags = covered(len(text), at := np.flatnonzero(repeats[low:low + len(text) - length + 1]), at + length)
            edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
            rows.append([{"low": int(a), "high": int(b)} for a, b in zip(edges[::2], edges[1::2])])
        kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        return pa.table({"anchor": table["anchor"], "key": table["key"], "spans": pa.array(rows, kind)})
    return spans


CUT = "id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _cut(batches):
    for batch in batches:
        for part in small_parts(batch, "text"):
            texts = Texts(part["text"])
            spans = part["spans"]
            row = np.repeat(np.arange(len(part)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            low, high = (texts.bounds[row] + flat.field(c).to_numpy(zero_copy_only=False) for c in ("low", "high"))
            gone = covered(len(texts.data), low, high)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
            begins[first] = gone[first]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[texts.bounds] for x in (gone, begins))
            size = np.diff(texts.bounds)
            yield pa.RecordBatch.from_arrays(
                [part["id"], strings(texts.data[~gone], texts.bounds[1:] - removed[1:], pa.binary()), pa.array(size),
                 pa.array(np.diff(removed)), pa.array(np.diff(spans))], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts anywhere else.

    Strings lie inside one text (as UTF-8) and are judged on the texts as given; all copies
    go, the first included. Returns one row per input row: id, kept (remaining bytes, which
    may begin or end inside a character), n_bytes, n_removed and n_spans (removed runs).

    A null text is empty; an empty or short text is returned as it is. Repeated rows are
    copies of each other like any others. Ids are whole numbers and may be null. Other
    columns are ignored, whatever their names.
    """
    texts = corpus(docs, id_col, text_col).withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(-2**63)))
    segments = stored(texts.mapInArrow(_segments(length), SEGMENT))
    distinct = segments.groupBy("anchor", "key").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "tie", "start", "windows", "before", "after")).alias("at"))
    distinct = stored(distinct.select("anchor", "key", "copies", "at.*"))
    halves = distinct.select("anchor", "key", "copies", F.explode(F.array_compact(F.array("before", "after"))).alias("half"))
    shared = halves.groupBy("half").agg(F.sum("copies").alias("n")).filter("n > 1").select("half")
    keys = halves.join(shared, "half", "left_semi").select("anchor", "key").distinct()
    chosen = stored(distinct.join(keys, ["anchor", "key"], "left_semi").drop("before", "after"))
    size = chosen.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    per_text = chosen.groupBy("id", "tie").agg(F.collect_list(F.struct("anchor", "key", "copies", "start", "windows")).alias("parts"))
    data = F.col("text").cast("binary")
    parts = F.transform("parts", lambda p: F.struct(
        p["anchor"].alias("anchor"), p["key"].alias("key"), p["copies"].alias("copies"),
        F.substring(data, (p["start"] + 1).cast("int"), (p["windows"] + length - 1).cast("int")).alias("bytes")))
    cut = (texts.join(per_text, ["id", "tie"]).select(F.explode(parts).alias("p")).select("p.*")
           .withColumn("group", F.pmod("anchor", F.lit(size // INDEX_BYTES + 1))))
    spans = stored(cut.groupBy("group").applyInArrow(
        _index(length), "anchor long, key long, spans array<struct<low: long, high: long>>").filter(F.size("spans") > 0)
        .dropDuplicates(["anchor", "key"]))
    gone = segments.join(spans, ["anchor", "key"]).select("id", "tie", F.transform(
        "spans", lambda s: F.struct((s["low"] + F.col("start")).alias("low"), (s["high"] + F.col("start")).alias("high"))).alias("spans"))
    gone = gone.groupBy("id", "tie").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    out = texts.join(gone, ["id", "tie"], "left").select("id", "text", "spans").mapInArrow(_cut, CUT)
    return out.withColumn("id", F.when(F.col("id") != F.lit(-2**63), F.col("id"))).withColumnRenamed("id", id_col)


def byte_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without their repeated 400-byte strings: sizes, removed runs and a digest of what is left."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
