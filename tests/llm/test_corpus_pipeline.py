"""The chain of corpus stages on a small folder of documents made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Prose with a near-copy, a benchmark item, a repeated line, missing and very long texts."""
    rng = random.Random(8)
    texts = {i: "\n".join(prose(rng, 30) for _ in range(4)) for i in range(60)}
    item = prose(rng, 40)
    texts[60] = texts[3].replace(" ", "  ", 1).rsplit(" ", 1)[0]  # nearly document 3
    texts[61] = prose(rng, 30) + "\n" + item + "\n" + prose(rng, 30)
    texts[62] = "\n".join([prose(rng, 40), texts[5].split("\n")[2], prose(rng, 40)])
    texts[63], texts[64], texts[65] = None, "", prose(rng, 20_000)
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(7, texts[7], "en", "web", 1), (66, texts[8], None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_every_stage_takes_effect(spark, folder):
    path, texts = folder
    packed = corpus_pipeline.run(spark, path).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for piece in sorted(packed, key=lambda p: (p.doc_id, p.start)):
        found.setdefault(piece.doc_id, {})[piece.start] = np.frombuffer(bytes(piece.ids), np.uint32)
    whole = {i: tokenizer.decode([t for start in sorted(p) for t in p[start][:]][:-1]) for i, p in found.items()}
    assert 61 not in whole and 63 not in whole and 64 not in whole  # a benchmark item, no text
    assert texts[5].split("\n")[2] not in whole[62] and texts[5] == whole[5]
    assert whole[65] == texts[65]
    clean = [i for i in range(60) if whole.get(i) == texts[i]]
    assert len(clean) == 60


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_accept_an_empty_table(spark, folder, name, stage):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    out = stage(spark, docs.limit(0), path)
    assert out.count() == 0 and (name == "packing" or out.columns == docs.columns)
