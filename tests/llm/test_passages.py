import random
import re

from cartwheel.llm.passages import levels, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Brute force: every window of every document against all that start earlier."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i:i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        out[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


def found(frame):
    return {r.doc_id: (r.text, r.n_words, r.n_removed) for r in frame.collect()}


def test_matches_brute_force(documents):
    rng = random.Random(5)
    shared = [" ".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(4)]
    rows = []
    for i in range(80):
        parts = [" ".join(rng.choice("abcdefghijklmnopq") for _ in range(rng.randint(0, 40)))]
        for _ in range(rng.randint(0, 2)):
            words = rng.choice(shared).split()
            low = rng.randint(0, 40)
            parts.append("\n\t".join(words[low:low + rng.randint(5, 40)]))
        rng.shuffle(parts)
        rows.append((i * 3, " ".join(parts)))
    rows += [(1000, None), (1001, ""), (1002, "  \n "), (1003, "a " * 3000), (1004, "é ü \x01 x " * 30)]
    for window in (20, 7):
        assert found(remove_repeated_passages(documents(rows), window)) == expected(rows, window)


def test_repeated_rows_get_equal_results(documents):
    text = " ".join(f"w{i}" for i in range(50))
    result = remove_repeated_passages(documents([(1, text), (1, text), (2, text), (None, text)]))
    assert sorted((r.doc_id or 0, r.n_removed) for r in result.collect()) == [(0, 0), (1, 50), (1, 50), (2, 50)]


def test_empty_table(documents):
    assert remove_repeated_passages(documents([])).count() == 0


def test_levels_at_most_double():
    assert levels(20) == [10, 20] and levels(7) == [7] and levels(50) == [13, 25, 50]
