"""Token counts of whole texts by a finite-state transducer compiled from a tokenizer.

A byte-level BPE tokenizer first splits a text into words, then each word into tokens. The
split is compiled into a transducer of eight states that reads one character at a time; the
step that begins a word emits the number of tokens of that word. A stretch of text is thus a
map from the state before it to the state after it. Texts are cut into short stretches whose
maps are worked out side by side, and a prefix scan composes them into the state in which
every stretch begins. How many tokens a word has is asked of the tokenizer when it first occurs.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.wordkeys import BYTE_VALUES, Texts, running, small_parts, window_keys

TOKEN_LIMIT = 512
WORDS_KEPT = 2_000_000  # words whose token counts a task remembers
STRETCH = 256  # characters in a stretch

# Kinds of characters. An apostrophe that may begin a contraction is followed by one letter ('s)
# or two ('re); white space is the last of its run if another character follows.
LETTER, DIGIT, OTHER, WHITE, SHORT, LONG, LAST_BLANK, LAST_WHITE = range(8)
# States: inside a run of one kind, after a blank that belongs to the next word, before the last
# one or two letters of a contraction, and after a complete word.
IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_WHITE, JOINING, ONE_LEFT, TWO_LEFT, DONE = range(8)
FIRST = 8  # added to the kind of a text's first character
PADDING = 16
CONTRACTIONS = {SHORT: [b"s", b"t", b"m", b"d"], LONG: [b"re", b"ve", b"ll"]}


def _byte_letters() -> dict[int, int]:
    """The letter that a byte-level tokenizer writes for each byte: printable ones stand for
    themselves, the others for the letters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, by 8 * kind + state."""
    begun = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, OTHER: IN_OTHERS, WHITE: IN_WHITE, SHORT: ONE_LEFT,
             LONG: TWO_LEFT, LAST_BLANK: JOINING, LAST_WHITE: DONE}
    going_on = {(LETTER, IN_LETTERS): IN_LETTERS, (DIGIT, IN_DIGITS): IN_DIGITS, (WHITE, IN_WHITE): IN_WHITE,
                (LETTER, JOINING): IN_LETTERS, (DIGIT, JOINING): IN_DIGITS,
                (LETTER, TWO_LEFT): ONE_LEFT, (LETTER, ONE_LEFT): DONE}
    going_on |= {(kind, state): IN_OTHERS for kind in (OTHER, SHORT, LONG) for state in (IN_OTHERS, JOINING)}
    follow, begins = np.zeros((17, 8), np.uint8), np.zeros((17, 8), bool)
    for kind, first_state in begun.items():
        for state in range(8):
            follow[kind, state] = going_on.get((kind, state), first_state)
            begins[kind, state] = (kind, state) not in going_on
        follow[kind + FIRST], begins[kind + FIRST] = first_state, True
    follow[PADDING] = range(8)
    return follow.ravel(), begins.ravel()


FOLLOW, BEGINS = _transducer()


def word_begins(kinds: np.ndarray) -> np.ndarray:
    """Which characters begin a word."""
    count = -(-len(kinds) // STRETCH)
    padded = np.full(count * STRETCH, PADDING, np.uint8)
    padded[:len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(count, STRETCH).T) * np.uint8(8)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], count, axis=1)  # one column a stretch
    for step in steps:
        maps = FOLLOW[maps + step]
    reach = 1
    while reach < count:
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    state = np.append(np.uint8(DONE), maps[DONE, :-1])
    begins = np.empty((STRETCH, count), bool)
    for i, step in enumerate(steps):
        at = state + step
        begins[i], state = BEGINS[at], FOLLOW[at]
    return begins.T.ravel()[:len(kinds)]


class WordSplitter:
    """The compiled split of a tokenizer."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        split, added = settings["pre_tokenizer"] or {}, settings["added_tokens"]
        if (split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space")
                or settings["normalizer"] or settings["post_processor"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, names))) if names else None
        self.special_firsts = {name[:1] for name in names}
        self.kinds = np.full(0x110000, PADDING, np.uint8)  # of characters; PADDING: not met yet

    def kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, digit, white space or other, as the tokenizer itself tells characters apart."""
        for point in np.unique(points[self.kinds[points] == PADDING]):
            def joins(before: str) -> bool:
                return len(self.tokenizer.pre_tokenizer.pre_tokenize_str(before + chr(point))) == 1
            self.kinds[point] = LETTER if joins("a") else DIGIT if joins("1") else OTHER if joins("!") else WHITE
        return self.kinds[points]

    def split(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words begin in UTF-8 data; no word crosses one of the bounds."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        data = np.append(data, np.zeros(3, np.uint8))
        points = data[at].astype(np.int32)
        for low, bits, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
            which = np.flatnonzero(data[at] >= low)
            value = data[at[which]].astype(np.int32) & bits
            for k in range(1, more + 1):
                value = value << 6 | data[at[which] + k] & 0x3F
            points[which] = value
        kinds = self.kinds_of(np.minimum(points, 0x10FFFF))
        firsts = np.searchsorted(at, bounds[:-1][np.diff(bounds) > 0])
        followed = np.append(kinds[1:] != WHITE, False)
        followed[firsts[1:] - 1] = False
        last = np.flatnonzero((kinds == WHITE) & followed)
        kinds[last] = np.where(points[last] == ord(" "), LAST_BLANK, LAST_WHITE)
        marks = np.flatnonzero(points == ord("'"))
        room = bounds[np.searchsorted(bounds, at[marks], side="right")] - at[marks] - 1
        for kind, endings in CONTRACTIONS.items():
            for ending in endings:
                fits = room >= len(ending)
                for k, byte in enumerate(ending):
                    fits &= data[at[marks] + 1 + k] == byte
                kinds[marks[fits]] = kind
        kinds[firsts] += FIRST
        return at[word_begins(kinds)]

    def words(self, texts: Texts) -> np.ndarray:
        """Where the words of all texts begin; a special token's own text is one word."""
        data, bounds = texts.data, texts.bounds
        if not len(data):
            return np.zeros(0, np.int64)
        named = [m.span() for m in self.special.finditer(data)] if self.special else []
        named = np.array([(low, high) for low, high in named if bounds[np.searchsorted(bounds, low, side="right")] >= high],
                         np.int64).reshape(-1, 2)
        starts = self.split(data, np.unique(np.concatenate([bounds, named.ravel()])))
        if len(named):
            last = np.maximum(np.searchsorted(named[:, 0], starts, side="right") - 1, 0)
            starts = starts[(starts <= named[last, 0]) | (starts >= named[last, 1])]
        return starts


    def tokens_of(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of single words."""
        model, special = self.tokenizer.model, self.special
        return [[self.tokenizer.token_to_id(word.decode())] if special and word[:1] in self.special_firsts and special.fullmatch(word)
                else [token.id for token in model.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))] for word in words]


class TokenCounter(WordSplitter):
    """The token counts of one task's texts; those of words seen before are remembered."""

    def __init__(self, path: str):
        super().__init__(path)
        self.forget()

    def forget(self) -> None:
        self.known, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        if len(self.known) > WORDS_KEPT:
            self.forget()
        texts = Texts(column)
        starts = self.words(texts)
        ends = np.append(starts[1:], len(texts.data))[:len(starts)]
        keys, sample, which = np.unique(window_keys(running(BYTE_VALUES[texts.data]), starts, ends),
                                        return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != keys)
        found = self.tokens_of([texts.data[starts[i]:ends[i]].tobytes() for i in sample[new]])
        self.known = np.insert(self.known, at[new], keys[new])
        self.tokens = np.insert(self.tokens, at[new], np.fromiter(map(len, found), np.int64, len(found)))
        tokens = self.tokens[np.searchsorted(self.known, keys)][which]
        return np.diff(np.append(0, np.cumsum(tokens))[np.searchsorted(starts, texts.bounds)])


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit` tokens).

    `tokenizer_path` names a byte-level BPE file of the `tokenizers` library, on every machine; by
    default byte_bpe_50k.json in the folder TOKENIZER_DIR. The counts are those of the library: a
    special token's text inside a document is one token, none is added at the ends.

    A null or empty text has no bytes and no tokens. An id may be null; repeated rows are counted
    once each; other columns, whatever their names, are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))

    def count(batches):
        counter = TokenCounter(path)
        for batch in batches:
            for part in small_parts(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], pa.array(counter.count(part["text"]))],
                                                 names=["id", "n_bytes", "n_tokens"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long"
    return texts.mapInArrow(count, schema).select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                                                  (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"))
