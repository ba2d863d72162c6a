import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cartwheel.llm.packing import pack_documents


def test_round_trip_and_little_padding(spark, documents, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    # Odd texts made up for the test: other white space, a special token's string, blanks at the ends.
    texts += [None, "", " ", "a  b  c\n\n", "x<|endoftext|> y", "\tit's  42,000   ok ", "z" * 9000, "\r\n a\x85\n"]
    rows = list(enumerate(texts))
    pieces = pack_documents(documents(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in parts), np.uint32).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], repr(text)[:80]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        size = sum(p.length for p in parts)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist() and size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding < 0.01 * sum(p.length for p in pieces)


def test_missing_ids_repeated_rows_and_empty_table(documents):
    rows = pack_documents(documents([(None, "a b"), (7, "a b"), (7, "a b")])).collect()
    assert sum(r.length for r in rows) == 9 and {r.doc_id for r in rows} == {None, 7}
    assert pack_documents(documents([])).count() == 0
