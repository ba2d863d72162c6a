import hashlib
import random
import re

import numpy as np

from cartwheel.llm.fill_middle import chunk_ends, fill_in_middle, original


def expected(doc_id, text):
    """Number of lines, form, sizes and output, cut with a regular expression."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def check(frame, rows):
    found = {r.doc_id: r for r in frame.withColumn("back", original(frame.output, frame.form)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        r = found[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(doc_id, text), repr(text)[:80]
        assert r.back == (text or "")


def test_matches_regular_expression_and_rebuilds_texts(spark, documents, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    rng = random.Random(11)
    passage = "".join(rng.choices("abc é\n", k=20_000))  # long lines and texts that share a long passage
    texts += [None, "", "\n", "\n\n\n", "one line", "a\r\nb\x85c", "x <P> y\nz", "<M>", "<\nP>", "a" * 100_000, passage,
              "head\n" + passage, passage + "\ntail", "<<\n<P\n<", "é\nü\n" * 9000]
    check(fill_in_middle(documents(list(enumerate(texts)))), list(enumerate(texts)))


def test_rate_and_share(documents):
    rows = [(i, "a\nb\nc\n") for i in range(2000)]
    forms = [r.form for r in fill_in_middle(documents(rows), rate=60, spm_share=25).collect()]
    assert 0.55 < 1 - forms.count("plain") / 2000 < 0.65 and 0.2 < forms.count("spm") / (2000 - forms.count("plain")) < 0.3


def test_chunks_depend_on_content_alone():
    data = np.random.default_rng(1).integers(0, 256, 100_000).astype(np.uint8)
    ends, moved = chunk_ends(data), chunk_ends(np.concatenate([data[:77], data]))
    assert 50 < len(ends) < 200 and set(ends[ends > 32] + 77) <= set(moved)


def test_missing_ids_repeated_rows_and_empty_table(documents):
    rows = fill_in_middle(documents([(None, "a\nb"), (7, "a\nb"), (7, "a\nb")])).collect()
    assert len(rows) == 3 and len({r.output for r in rows if r.doc_id}) == 1
    assert fill_in_middle(documents([])).count() == 0
