"""Quality classifier trained on weak labels.

Several simple labellers each vote that a text is fit, junk or toxic, or abstain. They overlap
and err; expectation-maximisation estimates how far to trust each from where they agree, and
from reviewers' marks where there are any. What the marked texts teach is one more vote on the
unmarked ones. The resulting class probabilities train a linear scorer on hashed words and word
shapes, which then judges every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import corpus, stored
from cartwheel.llm.wordkeys import BYTE_VALUES, Texts, running, small_parts, window_keys

PROBABILITIES = ("p_fit", "p_junk", "p_toxic")
FIT, JUNK, TOXIC, NONE = 0, 1, 2, 3
#: Words that insult a reader.
INSULTS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
STEM = 5  # bytes of a word that are also taken as a feature
SHAPES = 1 << 9  # kinds of word: capitals, digits, last character, same as the word before
TRAINING_DOCUMENTS = 4_000  # upper bound of the sample that the scorer is trained on
ROUNDS = 150
STEP = 0.5
KEPT_FROM = 0.8  # probability of being fit
SURPRISE = 5.0  # deviations above chance from which a cell tells something


def _word_keys(words: list[str]) -> np.ndarray:
    texts = Texts(pa.array(words))
    texts.find_words()
    return texts.words


class _Measured:
    """Words of many texts as hashed cells and shapes."""

    def __init__(self, column: pa.Array):
        exact, lower = Texts(column), Texts(column, lower=True)
        for texts in (exact, lower):
            texts.find_words()
        data, starts, ends = exact.data, exact.starts, exact.ends
        self.first, self.count = exact.first, np.diff(exact.first)
        self.row = np.repeat(np.arange(len(self.count)), self.count)
        last = data[ends - 1]
        letter = ((last | 32) >= ord("a")) & ((last | 32) <= ord("z")) | (last >= 128)
        upper = (data[starts] >= ord("A")) & (data[starts] <= ord("Z"))
        second = data[np.minimum(starts + 1, ends - 1)]
        self.capitals = upper & (second >= ord("A")) & (second <= ord("Z")) & (ends - starts > 1)
        self.marked = ~letter & ~np.isin(last, np.frombuffer(b".,;:?)'\"0123456789", np.uint8))
        self.again = np.zeros(len(starts), bool)
        self.again[1:] = (exact.words[1:] == exact.words[:-1]) & (self.row[1:] == self.row[:-1])
        self.shape = (np.where(letter, 0, last & 63) + 64 * upper + 128 * self.capitals + 256 * self.again).astype(np.int64)
        # Words are compared without the punctuation after them.
        stop = np.where(letter, ends, np.maximum(ends - 1, starts + 1))
        totals = running(BYTE_VALUES[lower.data])
        self.keys = window_keys(totals, starts, stop)
        self.stems = window_keys(totals, starts, np.minimum(starts + STEM, stop))

    def share(self, flags: np.ndarray) -> np.ndarray:
        return np.bincount(self.row[flags], minlength=len(self.count)) / np.maximum(self.count, 1)

    def votes(self) -> np.ndarray:
        """One column per labeller."""
        insults = [self.share(np.isin(self.keys, _word_keys(words))) > 0 for words in (INSULTS, INSULTS[::2], INSULTS[1::2])]
        marked, capitals, again = self.share(self.marked), self.share(self.capitals), self.share(self.again)
        order = np.lexsort((self.keys, self.row))
        new = np.ones(len(order), bool)
        new[1:] = (self.keys[order][1:] != self.keys[order][:-1]) | (self.row[order][1:] != self.row[order][:-1])
        variety = np.bincount(self.row[order][new], minlength=len(self.count)) / np.maximum(self.count, 1)

        def vote(high, low, kind):
            return np.where(high, kind, np.where(low, FIT, NONE))
        return np.stack([
            vote(marked > 0.2, marked < 0.05, JUNK), vote(capitals > 0.3, capitals < 0.1, JUNK),
            vote(again > 0.15, again < 0.05, JUNK), vote((variety < 0.2) & (self.count > 20), variety > 0.4, JUNK),
            vote(marked + capitals + again > 0.25, marked + capitals + again < 0.1, JUNK),
            *(vote(found, ~found, TOXIC) for found in insults)], axis=1).astype(np.int8)

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) of every word and word beginning, hashed to 32 bits."""
        return np.concatenate([self.row, self.row]), np.concatenate([self.keys >> np.uint64(32), self.stems & np.uint64(0xFFFFFFFF)]).astype(np.int64)

    def features(self, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, feature, weight): the telling cells that each text holds, then shares of word shapes."""
        rows, cells = self.hashed()
        at = np.searchsorted(telling, cells)
        known = np.append(telling, -1)[at] == cells
        rows, cells = np.divmod(np.unique(rows[known] * (len(telling) + 1) + at[known]), len(telling) + 1)
        share = 1 / np.maximum(self.count, 1)[self.row]
        return (np.concatenate([rows, self.row]), np.concatenate([cells, len(telling) + self.shape]),
                np.concatenate([np.ones(len(rows)), 10 * share]))


def trusted(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Class probabilities of each pattern of votes, by expectation-maximisation.

    The last column holds reviewers' marks, which are taken as given. The rest starts from the
    share of votes for each class, those against a text counting more. The work depends on the number of distinct
    patterns, which does not grow with the documents.
    """
    belief = np.stack([(patterns == k).mean(axis=1) * (1 if k == FIT else 6) for k in range(3)], axis=1) + 1e-3
    belief /= belief.sum(axis=1, keepdims=True)
    marked = patterns[:, -1] != NONE
    belief[marked] = np.eye(4)[patterns[marked, -1], :3]
    for _ in range(50):
        weight = belief * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (weight.sum() + 3)
        score = np.log(prior)[None].repeat(len(patterns), axis=0)
        for votes in patterns[:, :-1].T:
            table = np.stack([np.bincount(votes, weights=weight[:, k], minlength=4) for k in range(3)]) + 0.1
            score += np.log(table / table.sum(axis=1, keepdims=True))[:, votes].T
        belief = np.exp(score - score.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        belief[marked] = np.eye(4)[patterns[marked, -1], :3]
    return belief


def _softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def _scores(features: tuple[np.ndarray, np.ndarray, np.ndarray], count: int, weights: np.ndarray) -> np.ndarray:
    rows, cells, scale = features
    return np.stack([np.bincount(rows, weights=w[cells] * scale, minlength=count) for w in weights[:, :-1]], axis=1) + weights[:, -1]


def telling_cells(rows: np.ndarray, cells: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Cells held by clearly more junk or toxic texts than chance would give."""
    distinct, which = np.unique(cells, return_inverse=True)
    rows, which = np.divmod(np.unique(rows.astype(np.int64) * len(distinct) + which), max(len(distinct), 1))
    texts = np.bincount(which, minlength=len(distinct))
    chosen = np.zeros(len(distinct), bool)
    for k in (JUNK, TOXIC):
        held, expected = np.bincount(which, weights=target[rows, k], minlength=len(distinct)), texts * target[:, k].mean()
        chosen |= (held >= 3) & (held - expected > SURPRISE * np.sqrt(expected + 0.1))
    return distinct[chosen]


def trained(texts: pa.RecordBatch, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Telling cells, and weights (class, feature) of the linear scorer with a constant at the end."""
    held, done = [(np.zeros(0, np.int32), np.zeros(0, np.int64))], 0
    for part in small_parts(texts, "text"):
        rows, cells = _Measured(part["text"]).hashed()
        held.append(((rows + done).astype(np.int32), cells))
        done += len(part)
    telling = telling_cells(*map(np.concatenate, zip(*held)), target) if done else np.zeros(0, np.int64)
    parts, done = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    for part in small_parts(texts, "text"):
        rows, cells, scale = _Measured(part["text"]).features(telling)
        pairs, which = np.unique(rows * (len(telling) + SHAPES) + cells, return_inverse=True)
        parts.append((pairs // (len(telling) + SHAPES) + done, pairs % (len(telling) + SHAPES), np.bincount(which, weights=scale)))
        done += len(part)
    rows, cells, scale = features = tuple(map(np.concatenate, zip(*parts)))
    weights = np.zeros((3, len(telling) + SHAPES + 1))
    seen = np.full_like(weights, 1e-6)
    for _ in range(ROUNDS):
        error = (_softmax(_scores(features, done, weights)) - target) / max(done, 1)
        for k in range(3):
            slope = np.append(np.bincount(cells, weights=error[rows, k] * scale, minlength=len(telling) + SHAPES), error[:, k].sum())
            seen[k] += slope**2
            weights[k] -= STEP * slope / np.sqrt(seen[k])
    return telling, weights


def corrected(texts: pa.RecordBatch, target: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """`target` with one more vote on the unmarked texts: that of a scorer taught by the marked ones.

    It counts as far as it tells the marked classes apart; a class without marks keeps its probability.
    """
    if not marked.any() or marked.all():
        return target
    telling, weights = trained(texts.filter(pa.array(marked)), target[marked])
    votes = np.concatenate([_scores(_Measured(part["text"]).features(telling), len(part), weights).argmax(axis=1)
                            for part in small_parts(texts, "text")])
    table = np.stack([np.bincount(votes[marked], weights=target[marked, k], minlength=3) for k in range(3)]) + 0.1
    out = np.where(marked[:, None], target, target * (table / table.sum(axis=1, keepdims=True))[:, votes].T)
    return out / out.sum(axis=1, keepdims=True)


def _voting(batches):
    for batch in batches:
        for part in small_parts(batch, "text"):
            votes = _Measured(part["text"]).votes()
            pattern = ["".join(map(str, v)) for v in votes.tolist()]
            yield pa.RecordBatch.from_arrays([part["id"], part["tie"], pa.array(pattern, pa.string())], names=["id", "tie", "votes"])


def _scoring(telling: np.ndarray, weights: np.ndarray):
    def score(batches):
        for batch in batches:
            for part in small_parts(batch, "text"):
                p = _softmax(_scores(_Measured(part["text"]).features(telling), len(part), weights))
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(p[:, k]) for k in range(3))], names=["id", *PROBABILITIES])
    return score


def classify_quality(docs: DataFrame, marks: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, p_fit, p_junk, p_toxic, kept): class probabilities of every row, kept if
    fit with a probability of at least 0.8.

    `marks` (id, quality, toxic) holds reviewers' marks of some documents, 0 or 1. The
    labellers vote on all documents. The scorer is trained on a sample, drawn by a hash of id
    and text, of at most 4,000 of all documents, on the class probabilities that votes and marks
    give them. Null, empty and wordless texts are judged by the classes' frequencies alone. Repeated rows get equal results. Other columns are ignored.
    """
    texts = corpus(docs, id_col, text_col)
    votes = stored(texts.mapInArrow(_voting, texts.select("id", "tie").schema.add("votes", "string")))
    mark = F.lit(NONE)
    if marks is not None:
        given = marks.groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
        votes = votes.join(given, "id", "left")
        mark = (F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, JUNK)
                .when(F.col("quality") == 1, FIT).otherwise(NONE))
    votes = votes.select("id", "tie", F.concat("votes", mark.cast("string")).alias("votes"))
    patterns = votes.groupBy("votes").count().orderBy("votes").collect()  # a few dozen kinds
    table = np.array([[int(v) for v in r.votes] for r in patterns], int).reshape(-1, 9)
    belief = dict(zip([r.votes for r in patterns], trusted(table, np.array([r["count"] for r in patterns]))))
    # One draw from all documents, and one from the marked ones to learn what they teach.
    parts = [int(min(1, 0.95 * TRAINING_DOCUMENTS / max(sum(r["count"] for r in some), 1)) * 1_000_000)
             for some in (patterns, [r for r in patterns if int(r.votes[-1]) != NONE])]
    place = F.pmod(F.xxhash64("tie", "id"), F.lit(1_000_000))
    chosen = votes.withColumn("drawn", place < parts[0]).filter(F.col("drawn") | (place < parts[1]) & ~F.endswith("votes", F.lit(str(NONE))))
    sample = (texts.filter(place < max(parts)).join(chosen.dropDuplicates(["id", "tie"]), ["id", "tie"])
              .select("text", "votes", "tie", "drawn").limit(2 * TRAINING_DOCUMENTS).toArrow().sort_by("tie").combine_chunks())
    target = np.array([belief[v] for v in sample["votes"].to_pylist()]).reshape(-1, 3)
    batches = sample.to_batches()
    batch = batches[0] if batches else pa.RecordBatch.from_pylist([], sample.schema)
    marked = np.array([int(v[-1]) != NONE for v in sample["votes"].to_pylist()], bool)
    drawn = np.array(sample["drawn"].to_pylist(), bool)
    telling, weights = trained(batch.filter(pa.array(drawn, pa.bool_())), corrected(batch, target, marked)[drawn])
    schema = texts.select("id").schema
    for name in PROBABILITIES:
        schema = schema.add(name, "double")
    out = texts.mapInArrow(_scoring(telling, weights), schema)
    return out.withColumn("kept", F.col("p_fit") >= KEPT_FROM).withColumnRenamed("id", id_col)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality classes of all documents."""
    return classify_quality(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
