"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts over all training documents give each word a class: frequent words are classes of
their own, the others are grouped by frequency and form. A small gated recurrent network
predicts the next class from everything before it in the document; the word's share of its
class completes the probability, so that all words, unseen ones included, sum to one. Tasks
train copies of the network on their own text, which are averaged; every token of the training
texts is learnt from once. Only numpy is used.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import blocks, corpus, stored
from cartwheel.llm.wordkeys import Texts

BLOCK_BYTES = 2_000_000
BUCKET_BYTES = 16_000_000
HEAD_SHARE = 300  # a word with over 1/300 of all tokens is its own class, so there are fewer than 300
FORMS, BANDS = 8, 12
UNSEEN, END = FORMS * BANDS, FORMS * BANDS + 1  # classes; frequent words follow
HIDDEN = 32
WINDOW, WINDOWS = 32, 4  # steps of back-propagation, and windows a training run carries its state over
STRETCH = WINDOW * WINDOWS  # tokens that a training run predicts
NOTHING = np.iinfo(np.uint16).max  # fills the last run
PART = 4096  # training runs that one copy of the network learns from
ROUNDS = 2  # each on its own share of the texts, from the average of the round before
BATCH = 128  # training runs side by side
BASE_SHARE = 0.02  # of the plain class frequencies in every prediction


def _training(ids: pa.ChunkedArray) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % 5 != 1 for i in ids.to_pylist()], bool)


class _Block:
    def __init__(self, table: pa.Table):
        self.ids, self.texts = table["id"], Texts(table["text"], lower=True)
        self.texts.find_words()
        self.count = np.diff(self.texts.first)
        self.row = np.repeat(np.arange(len(self.count)), self.count)
        self.distinct, self.one, self.which = np.unique(self.texts.words, return_index=True, return_inverse=True)

    def forms(self) -> np.ndarray:
        """Kind of each distinct word: length, ending in a letter, all in ASCII."""
        data, starts, ends = self.texts.data, self.texts.starts[self.one], self.texts.ends[self.one]
        wide = np.concatenate([[0], np.cumsum(data >= 128)])
        last = data[ends - 1]
        letter = (last >= ord("a")) & (last <= ord("z")) | (last >= 128)
        return (4 * (ends - starts > 6) + 2 * letter + (wide[ends] > wide[starts])).astype(np.uint8)


ASK = "bucket int, block int, keys binary, counts binary, forms binary"
REPLY = "bucket int, block int, n int, counts binary, total long, distinct long, mass binary, top_keys binary, top_counts binary"


def _ask(buckets: int):
    def ask(table):
        block = _Block(table)
        training = _training(block.ids)[block.row]
        counts = np.bincount(block.which[training], minlength=len(block.distinct)).astype(np.uint32)
        forms = block.forms()
        bucket = ((block.distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        spans = list(zip(edges, [*edges[1:], len(bucket)]))
        return pa.table({"bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int32()),
                         "block": pa.array([table["block"][0].as_py()] * len(spans), pa.int32()),
                         **{name: pa.array([values[a:b].tobytes() for a, b in spans], pa.binary())
                            for name, values in (("keys", block.distinct), ("counts", counts), ("forms", forms))}})
    return ask


def band(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts, 1)).astype(np.int64), BANDS - 1)


def _count(table: pa.Table) -> pa.Table:
    """Each word's count over all blocks, for each block that asked; the bucket's totals in its first row."""
    keys, counts, forms = ([np.frombuffer(x, kind) for x in table[name].to_pylist()]
                           for name, kind in (("keys", np.uint64), ("counts", np.uint32), ("forms", np.uint8)))
    distinct, one, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)
    seen, form = total > 0, np.concatenate(forms)[one].astype(np.int64)
    mass = np.bincount((form * BANDS + band(total))[seen], weights=total[seen] + 0.5, minlength=UNSEEN)
    top = np.argsort(total)[-HEAD_SHARE:]
    replies = np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])
    n = len(keys)

    def first(value, other):
        return [value] + [other] * (n - 1)
    return pa.table({"bucket": table["bucket"], "block": table["block"], "n": pa.array([len(k) for k in keys], pa.int32()),
                     "counts": pa.array([r.astype(np.uint32).tobytes() for r in replies], pa.binary()),
                     "total": pa.array(first(int(total.sum()), 0), pa.int64()), "distinct": pa.array(first(int(seen.sum()), 0), pa.int64()),
                     "mass": pa.array(first(mass.tobytes(), None), pa.binary()),
                     "top_keys": pa.array(first(distinct[top].tobytes(), None), pa.binary()),
                     "top_counts": pa.array(first(total[top].tobytes(), None), pa.binary())})


ENCODED = "id long, held_out boolean, n_tokens long, n_known long, base_score double, inner double, classes binary"


class _Classes:
    """Word classes and their shares, from the totals of all buckets."""

    def __init__(self, totals: list, ends: int):
        self.n = sum(r.total for r in totals) + ends
        self.distinct = sum(r.distinct for r in totals) + (ends > 0)
        self.ends = ends
        mass = sum((np.frombuffer(r.mass) for r in totals), np.zeros(UNSEEN))
        keys, counts = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(r[c], kind) for r in totals)])
                        for c, kind in (("top_keys", np.uint64), ("top_counts", np.int64)))
        head = counts * HEAD_SHARE > self.n
        order = np.argsort(keys[head])
        self.heads, head_counts = keys[head][order], counts[head][order]
        # Frequent words stay in their old class's mass too: an upper bound, so nothing sums to over one.
        self.mass = np.concatenate([mass, [0.5, ends + 0.5], head_counts + 0.5])

    def encode(self, table: pa.Table, reply: pa.Table) -> pa.Table:
        block = _Block(table)
        rows = sorted(zip(reply["bucket"].to_pylist(), reply["counts"].to_pylist()))
        counts = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(c, np.uint32) for _, c in rows)]).astype(np.int64)
        kind = np.where(counts > 0, block.forms().astype(np.int64) * BANDS + band(counts), UNSEEN)
        at = np.searchsorted(self.heads, block.distinct)
        head = np.append(self.heads, np.uint64(0))[at] == block.distinct
        kind[head & (at < len(self.heads))] = END + 1 + at[head & (at < len(self.heads))]
        base = np.log10((counts + 0.5) / (self.n + 0.5 * (self.distinct + 1)))
        inner = np.log10((counts + 0.5) / self.mass[kind])
        docs, which = len(block.count), block.which
        end = np.log10((self.ends + 0.5) / (self.n + 0.5 * (self.distinct + 1)))
        classes = kind[which].astype(np.uint16)
        finish = np.array([END], np.uint16).tobytes()
        return pa.table({
            "id": block.ids, "held_out": pa.array(~_training(block.ids)), "n_tokens": pa.array(block.count + 1),
            "n_known": pa.array(np.bincount(block.row[counts[which] > 0], minlength=docs) + (self.ends > 0)),
            "base_score": pa.array(np.bincount(block.row, weights=base[which], minlength=docs) + end),
            "inner": pa.array(np.bincount(block.row, weights=inner[which], minlength=docs)),
            "classes": pa.array([classes[a:b].tobytes() + finish for a, b in zip(block.texts.first, block.texts.first[1:])], pa.binary())})


class Network:
    """A gated recurrent network over classes; `p` holds its weights."""

    def __init__(self, classes: int, p: list[np.ndarray] | None = None):
        rng, h = np.random.default_rng(1), HIDDEN
        shapes = [(classes, 3 * h), (h, 3 * h), (h, classes), (classes,)]
        self.p = p or [(rng.normal(size=s) * (0.2 if len(s) > 1 else 0)).astype(np.float32) for s in shapes]

    def step(self, last: np.ndarray, state: np.ndarray) -> tuple:
        x, g = self.p[0][last], state @ self.p[1]
        h = HIDDEN
        gates = 1 / (1 + np.exp(-(x[:, :2 * h] + g[:, :2 * h])))
        z, r, gn = gates[:, :h], gates[:, h:], g[:, 2 * h:]
        n = np.tanh(x[:, 2 * h:] + r * gn)
        return n + z * (state - n), (z, r, n, gn)

    def predict(self, state: np.ndarray) -> np.ndarray:
        score = state @ self.p[2] + self.p[3]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def slopes(self, tokens: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients over one window (back-propagation stops at its start), and the state after it."""
        h, steps, before, new = HIDDEN, [], [], []
        given = np.where(tokens == NOTHING, END, tokens).T
        inside = (given != END)[:, :, None]  # each text starts without a state
        for t, last in enumerate(given[:-1]):
            before.append(state * inside[t])
            state, parts = self.step(last, before[-1])
            steps.append(parts)
            new.append(state)
        before, new = np.stack(before), np.concatenate(new)
        error = self.predict(new)
        error[np.arange(len(error)), given[1:].ravel()] -= 1
        error *= (tokens.T[1:] != NOTHING).reshape(-1, 1) / tokens.size
        ahead = (error @ self.p[2].T).reshape(before.shape)
        dx = np.empty((*ahead.shape[:2], 3 * h), ahead.dtype)
        dg, after = np.empty_like(dx), np.zeros_like(state)
        for t in range(len(steps) - 1, -1, -1):
            old, (z, r, n, gn) = before[t], steps[t]
            dh = ahead[t] + after
            dn = dh * (1 - z) * (1 - n * n)
            dx[t] = np.concatenate([dh * (old - n) * z * (1 - z), dn * gn * r * (1 - r), dn], axis=1)
            dg[t] = dx[t]
            dg[t, :, 2 * h:] *= r
            after = (dh * z + dg[t] @ self.p[1].T) * inside[t]
        order = np.argsort(given[:-1], axis=None, kind="stable")
        inputs = given[:-1].ravel()[order]
        starts = np.flatnonzero(np.diff(inputs, prepend=-1))
        by_input = np.zeros_like(self.p[0])
        by_input[inputs[starts]] = np.add.reduceat(dx.reshape(-1, 3 * h)[order], starts)
        return [by_input, before.reshape(-1, h).T @ dg.reshape(-1, 3 * h), new.T @ error, error.sum(axis=0)], state

    def train(self, runs: np.ndarray) -> None:
        """Adam steps over batches of runs, ever smaller ones; the state is carried from window to window."""
        first, second, step = [np.zeros_like(w) for w in self.p], [np.zeros_like(w) for w in self.p], 0
        for low in range(0, len(runs), BATCH):
            batch = runs[low:low + BATCH]
            rate = 0.02 * (1 - low / len(runs))
            state = np.zeros((len(batch), HIDDEN), np.float32)
            for start in range(0, STRETCH, WINDOW):
                slopes, state = self.slopes(batch[:, start:start + WINDOW + 1], state)
                step += 1
                for w, m, v, g in zip(self.p, first, second, slopes):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def training_runs(texts: list[bytes]) -> np.ndarray:
    """All texts, one after the other, in consecutive stretches that each start with the token before them."""
    tokens = np.frombuffer(b"".join(texts), np.uint16)
    count = -(-len(tokens) // STRETCH)
    padded = np.full(count * STRETCH + 1, NOTHING, np.uint16)
    padded[0], padded[1:len(tokens) + 1] = END, tokens
    return padded[np.arange(count)[:, None] * STRETCH + np.arange(STRETCH + 1)]


def _learn(classes: int, weights: list[np.ndarray] | None):
    def learn(table: pa.Table) -> pa.Table:
        runs = training_runs(sorted(table["classes"].to_pylist()))
        network = Network(classes, [w.copy() for w in weights] if weights else None)
        network.train(np.random.default_rng(table.num_rows).permutation(runs).astype(np.int64))
        flat = np.concatenate([w.ravel() for w in network.p])
        pieces = np.array_split(flat, 16)
        return pa.table({"piece": pa.array(range(16), pa.int32()), "weights": pa.array([p.astype(np.float32).tobytes() for p in pieces], pa.binary())})
    return learn


def _average(table: pa.Table) -> pa.Table:
    total = np.zeros(len(table["weights"][0].as_py()) // 4)
    for piece in table["weights"]:
        total += np.frombuffer(piece.as_py(), np.float32)
    return pa.table({"piece": table["piece"][:1], "weights": pa.array([(total / table.num_rows).astype(np.float32).tobytes()], pa.binary())})


def _score(classes: int, weights: list[np.ndarray], share: np.ndarray):
    def score(batches):
        network = Network(classes, weights)
        for batch in batches:
            texts = [np.frombuffer(c, np.uint16) for c in batch["classes"].to_pylist()]
            sizes = np.array([len(t) for t in texts], int)
            total = np.zeros(len(texts))
            longest = np.argsort(-sizes, kind="stable")
            for low in range(0, len(texts), 2048):
                rows = longest[low:low + 2048]  # texts of like length, read side by side to their ends
                flat, starts = np.concatenate([texts[i] for i in rows]), np.cumsum([0, *sizes[rows]])[:-1]
                state, last = np.zeros((len(rows), HIDDEN), np.float32), np.full(len(rows), END)
                for t in range(sizes[rows[0]]):
                    n = np.searchsorted(-sizes[rows], -t, side="left")
                    state, _ = network.step(last[:n], state[:n])
                    last = flat[starts[:n] + t].astype(np.int64)
                    p = network.predict(state)[np.arange(n), last]
                    total[rows[:n]] += np.log10((1 - BASE_SHARE) * p + BASE_SHARE * share[last])
            inner = batch["inner"].to_numpy()
            keep = [batch[c] for c in ("id", "held_out", "n_tokens", "n_known", "base_score")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(total + inner)], names=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, with a word-frequency score to compare it with.

    Learns from the documents whose crc32 of the id (as text) is not 1 modulo 5. Returns one
    row per input row: id, held_out, n_tokens (words and one end), n_known (seen in training),
    train_tokens, base_score and score. Letters A-Z are lower-cased.

    A null, empty or wordless text is the end alone. Repeated rows count as often as they
    occur. A null id counts as the text "None". Other columns are ignored.
    """
    texts = corpus(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    dealt, size = blocks(texts, BLOCK_BYTES)
    by_block = dealt.groupBy("block")
    replies = stored(by_block.applyInArrow(_ask(size // BUCKET_BYTES + 1), ASK).groupBy("bucket").applyInArrow(_count, REPLY))
    totals = replies.filter("mass is not null").select("total", "distinct", "mass", "top_keys", "top_counts").collect()
    ends = texts.filter(F.pmod(F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("None"))), F.lit(5)) != 1).count()
    classes = _Classes(totals, ends)
    encoded = stored(by_block.cogroup(replies.groupBy("block")).applyInArrow(lambda text, reply: classes.encode(text, reply), ENCODED))
    parts, n = classes.n // (STRETCH * PART * ROUNDS) + 1, len(classes.mass)
    training = encoded.filter("not held_out").select("classes", F.pmod(F.xxhash64("id", "classes"), F.lit(parts * ROUNDS)).alias("part"))
    weights = Network(n).p
    for k in range(ROUNDS):
        learned = (training.filter(F.col("part") % ROUNDS == k).groupBy("part")
                   .applyInArrow(_learn(n, weights), "piece int, weights binary")
                   .groupBy("piece").applyInArrow(_average, "piece int, weights binary").orderBy("piece").collect())
        if learned:
            flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in learned])
            edges = np.cumsum([w.size for w in weights])[:-1]
            weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, edges), weights)]
    out = encoded.mapInArrow(_score(n, weights, classes.mass / classes.mass.sum()),
                             "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return out.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(classes.n).cast("long").alias("train_tokens"),
                      "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
