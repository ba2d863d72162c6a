import os
import random

import pytest
from tokenizers import Tokenizer

from cartwheel.llm.token_counts import count_tokens


def check(frame, rows, tokenizer):
    found = {r.doc_id: r for r in frame.collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        tokens = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        row = found[doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), tokens, tokens > 512), repr(text)[:80]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library(spark, documents, data_dir, tokenizer):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    # Odd texts made up for the test: white space of all kinds, contractions, special tokens, long words.
    texts += [None, "", " ", "\n", "  \n ", "a  b \n c\n\n", "x<|endoftext|> y", "<|endoftext|><|endoftext|>", " <|endoftext", "|>",
              "it's we'll they've I'd 'sup ''s !'s 's's 'll'r 'r 'l", "'", "s'", "re", "\tit's  42,000   ok ", "z" * 9000,
              "\r\n a\x85\n", "a b  c　", "\x1c \x1f", "½²٣ 五 ñ é \U0001F600\U0001F600 \U0001D7D8", "'S 'ſ", "a" * 511 + " b"]
    rows = list(enumerate(texts))
    check(count_tokens(documents(rows)), rows, tokenizer)


def test_random_strings(documents, tokenizer):
    rng = random.Random(3)
    parts = [" ", " ", "\n", "\t", "'", "'s", "'re", "r", "e", "l", "S", "7", "é", " ", "€", "-", "<|endoftext|>", "٣"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 700)))) for i in range(400)]
    check(count_tokens(documents(rows)), rows, tokenizer)


def test_missing_ids_repeated_rows_and_empty_table(documents):
    rows = count_tokens(documents([(None, "a b"), (7, "a b"), (7, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (7, 2), (7, 2)]
    assert count_tokens(documents([])).count() == 0


def test_other_kinds_of_tokenizers_are_refused(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(Exception, match="not a plain byte-level"):
        count_tokens(documents([(1, "a")]), path).collect()
