import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.language_model import END, NOTHING, Network, score_documents, training_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_match_and_model_beats_word_frequencies(spark, documents, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()]
    rows = list(enumerate([*texts, None, "", " \n"]))
    counts = Counter()
    for i, text in rows:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update(tokens(text))
    n, v = sum(counts.values()), len(counts)
    result = score_documents(documents(rows)).collect()
    assert len(result) == len(rows)
    gain = size = 0
    for r in result:
        words = tokens(rows[r.doc_id][1])
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        if r.held_out:
            gain, size = gain + r.score - r.base_score, size + r.n_tokens
    print("gain per held-out token", gain / size)
    assert gain / size > 0.1


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = Network(7)
    network.p = [w.astype(np.float64) + 0.1 for w in network.p]
    runs, state = rng.integers(0, 7, (3, 6)), np.zeros((3, 32))

    def loss():
        h, total = state, 0
        for t in range(5):
            h, _ = network.step(runs[:, t], h)
            total -= np.log(network.predict(h)[np.arange(3), runs[:, t + 1]]).sum()
        return total / runs.size
    slopes, _ = network.slopes(runs, state)
    for w, d in zip(network.p, slopes):
        at = tuple(0 if k else int(runs[0, 0]) for k in range(w.ndim)) if w is network.p[0] else (0,) * w.ndim
        w[at] += 1e-6
        high = loss()
        w[at] -= 2e-6
        assert abs((high - loss()) / 2e-6 - d[at]) < 1e-6
        w[at] += 1e-6


def test_every_training_token_is_learnt_once():
    texts = [(np.arange(n) % 90).astype(np.uint16) for n in (1, 5, 128, 129, 3000)]
    runs = training_runs([t.tobytes() for t in texts])
    learnt = runs[:, 1:].ravel()
    assert (learnt[learnt != NOTHING] == np.concatenate(texts)).all()
    assert runs[0, 0] == END and (runs[1:, 0] == runs[:-1, -1]).all()


def test_repeated_rows_missing_ids_and_empty_table(documents):
    assert score_documents(documents([(1, "a b"), (1, "a b"), (None, None)])).filter(F.col("score") < 0).count() == 3
    assert score_documents(documents([])).count() == 0
