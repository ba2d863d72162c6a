import random
from collections import Counter

import numpy as np

from cartwheel.llm.byte_repeats import remove_repeated_bytes, repeated_windows, suffix_order


def expected(rows, length):
    """Brute force over every string of the given length."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    counts = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, text in texts:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, kept, len(text), sum(gone), sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))))
    return sorted(out)


def check(documents, rows, length):
    found = remove_repeated_bytes(documents(rows), length).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found) == expected(rows, length)


def test_matches_brute_force(documents):
    rng = random.Random(9)
    shared = ["".join(rng.choice("abc é") for _ in range(300)) for _ in range(5)]
    rows = []
    for i in range(90):
        text = "".join(rng.choice("abcdef ü") for _ in range(rng.randint(0, 150)))
        for _ in range(rng.randint(0, 3)):
            low = rng.randint(0, 200)
            text += rng.choice(shared)[low:low + rng.randint(30, 160)] + rng.choice("xyz")
        rows.append((i, text))
    rows += [(200, None), (201, ""), (202, "a" * 500), (203, "tick tock " * 60), (204, rows[3][1]), (205, rows[3][1])]
    check(documents, rows, 60)
    check(documents, rows, 100)


def test_repeated_rows_are_copies(documents):
    check(documents, [(1, "".join(map(chr, range(40, 120)))), (1, "".join(map(chr, range(40, 120)))), (2, "short")], 50)


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([])).count() == 0


def test_index_on_one_text():
    rng = random.Random(1)
    data = bytes(rng.choice(b"ab") for _ in range(3000)) * 2
    array = np.frombuffer(data, np.uint8)
    assert suffix_order(array).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    for length in (12, 40):
        counts = Counter(data[i:i + length] for i in range(len(data) - length + 1))
        assert repeated_windows(array, length).tolist() == [counts.get(data[i:i + length], 0) > 1 for i in range(len(data))]
