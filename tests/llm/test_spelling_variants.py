import random
import re
from collections import Counter

from cartwheel.llm.spelling_variants import spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, length, least):
    """Brute force: every word against every other."""
    found = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    counts = {w: n for w, n in found.items() if len(w) >= length and n >= least}
    forms, out = {}, {}
    for w, n in counts.items():
        near = [v for v in counts if one_apart(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
        out[w] = [n, len(near), counts.get(forms[w])]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w])
    return out


def found(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_matches_brute_force(documents):
    rng = random.Random(2)
    texts = []
    for _ in range(60):  # few letters, so that runs of equal letters and shared neighbours abound
        word = "".join(rng.choices("abÉ", k=rng.randint(2, 7)))
        texts.append(" ".join([word] * rng.choice([1, 2, 5, 6, 30, 200, 1100])))
    texts += [None, "", "  ", "1 2", "aab-AAB aab,aab" * 50]
    rows = list(enumerate(texts))
    for length, least in ((3, 2), (2, 5)):
        assert found(spelling_variants(documents(rows), length, least)) == expected(texts, length, least)


def test_chain_of_forms_ends_in_one_root(documents):
    texts = [" ".join([w] * n) for w, n in [("colouur", 5), ("colour", 25), ("colours", 130), ("coloursx", 700), ("harbor", 7), ("harbur", 34)]]
    words = found(spelling_variants(documents(list(enumerate(texts)))))
    assert words["colouur"] == ("colour", "coloursx", 5, 1, 25)
    assert words["harbor"] == (None, "harbor", 7, 1, None) and words["coloursx"][1] == "coloursx"


def test_every_letter_can_take_one_place(documents):
    letters = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]
    texts = [" ".join(f"spell{x}ng" for x in letters)] * 5
    words = found(spelling_variants(documents(list(enumerate(texts)))))
    assert len(words) == len(letters) and {w[3] for w in words.values()} == {len(letters) - 1}


def test_empty_table(documents):
    assert spelling_variants(documents([])).count() == 0
