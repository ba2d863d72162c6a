import random
import re
from collections import Counter

from cartwheel.llm.quality_rules import quality_filter, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(documents):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(["a ", "b ", "cd ", "é# ", "\n", "\t", "x|y "]) for _ in range(rng.randint(0, 60)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, " \n\v\n"), (903, "one two three four five six " * 400), (904, "w v " * 12)]
    found = {r.doc_id: r for r in quality_verdicts(documents(rows)).collect()}
    for doc_id, text in rows:
        r, want = found[doc_id], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_keeps_labelled_good_documents_and_drops_bad_ones(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    verdicts = quality_verdicts(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"))
    share = {r.quality: r.share for r in verdicts.join(labels, "doc_id").groupBy("quality").agg({"kept": "count"}).join(
        verdicts.join(labels, "doc_id").filter("kept").groupBy("quality").count(), "quality")
        .selectExpr("quality", "count / `count(kept)` share").collect()}
    print(share)
    assert share[1] > 0.97 and share.get(0, 0) < 0.2


def test_filter_keeps_columns_and_takes_missing_values(spark, documents):
    words = " ".join(f"word{i}" for i in range(30))
    docs = documents([(1, words), (1, words), (None, words), (2, None)])
    kept = quality_filter(docs)
    assert kept.columns == docs.columns and kept.count() == 3
    assert quality_filter(documents([])).count() == 0
