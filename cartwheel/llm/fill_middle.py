"""Fill-in-the-middle transformation of documents: cut at line ends and reorder the parts.

Cuts are drawn in lines, so every text needs its number of lines and the places where they end.
Texts are cut into chunks wherever a rolling hash of the last 32 bytes says so; equal passages
then give equal chunks in every text. What is known of a chunk (where its lines end) is
remembered under its content, and adding up the chunks' counts finds the chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from bisect import bisect_left
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.wordkeys import BYTE_VALUES, Texts, small_parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
REACH = 32  # bytes the rolling hash looks back
CHUNK_BITS = 10  # a chunk has 2 ** 10 bytes on average
BYTES_KEPT = 64_000_000  # chunk contents that a task remembers
GEAR = BYTE_VALUES.astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places after which a chunk ends, chosen by the 32 bytes before them alone."""
    rolling, reach = GEAR[data], 1
    while reach < REACH:
        longer = rolling.copy()
        longer[reach:] += rolling[:-reach] << np.uint32(reach)
        rolling, reach = longer, 2 * reach
    return np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1


class LineEnds:
    """Line ends of chunks, remembered under the chunks' content."""

    def __init__(self):
        self.known, self.size = {}, 0

    def of(self, chunk: bytes) -> list[int]:
        """Places just after the chunk's line breaks."""
        ends = self.known.get(chunk)
        if ends is None:
            if self.size > BYTES_KEPT:
                self.__init__()
            ends = (np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10) + 1).tolist()
            self.known[chunk] = ends
            self.size += len(chunk)
        return ends


class Lines:
    """A text's lines, from the line ends of its chunks."""

    def __init__(self, text: bytes, ends: list[int], memory: LineEnds):
        self.starts = [0, *ends]
        self.size = len(text)
        self.chunks = [memory.of(text[low:high]) for low, high in zip(self.starts, [*ends, self.size])]
        self.upto = list(accumulate(map(len, self.chunks)))
        self.count = self.upto[-1] + (not text.endswith(b"\n") and text != b"")

    def end(self, lines: int) -> int:
        """Where the first so many lines end."""
        if not lines:
            return 0
        if lines > self.upto[-1]:
            return self.size
        chunk = bisect_left(self.upto, lines)
        return self.starts[chunk] + self.chunks[chunk][lines - 1 - (self.upto[chunk - 1] if chunk else 0)]


def _characters(text: bytes) -> int:
    return len(text) if text.isascii() else len(text.decode(errors="replace"))


def rearranged(text: bytes, lines: Lines, key: str, rate: int, spm_share: int) -> tuple:
    """Form, characters of prefix and middle, and output of one text."""
    digest = hashlib.sha256(key.encode()).digest()
    draws = [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, text
    low, high = sorted(lines.end(draw % (lines.count + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if draws[3] % 100 < spm_share:
        form, output = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, output = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return form, _characters(prefix), _characters(middle), b"".join(output)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_share: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n (lines), form, prefix_chars, middle_chars and output.

    Two cuts at line ends, drawn from the SHA-256 of `seed:id`, divide a text into prefix, middle
    and suffix. Of 100 texts about `rate` are rearranged, `spm_share` in 100 of these as
    <S>suffix<P>prefix<M>middle (spm) and the others as <P>prefix<S>suffix<M>middle (psm).
    `original` undoes it.

    The rest stays as it is (plain), as do null and empty texts, both with an empty output, and
    texts that hold one of the three marks. A null id is drawn for as an empty one. Rows equal in
    id and text give equal results; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def rearrange(batches):
        memory = LineEnds()
        for batch in batches:
            for part in small_parts(batch, "text"):
                column = Texts(part["text"])
                data, ends, rows = column.data.tobytes(), chunk_ends(column.data), []
                for doc_id, low, high in zip(part["id"].to_pylist(), column.bounds[:-1].tolist(), column.bounds[1:].tolist()):
                    text = data[low:high]
                    inside = ends[np.searchsorted(ends, low + REACH):np.searchsorted(ends, high)] - low
                    lines = Lines(text, inside.tolist(), memory)
                    rows.append((lines.count, *rearranged(text, lines, f"{seed}:{'' if doc_id is None else doc_id}", rate, spm_share)))
                columns = list(zip(*rows)) or [[]] * 5
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
                values = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([part["id"], *values[:4], values[4].cast(pa.string())],
                                                 names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return texts.mapInArrow(rearrange, schema).withColumnRenamed("id", id_col)


def original(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rearranged."""
    first, second, middle = (F.split(output, "<[PSM]>")[i] for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def middle_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document was rearranged, with checksums of the output and of the text rebuilt from it."""
    docs = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
