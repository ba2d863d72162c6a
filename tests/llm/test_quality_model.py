import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm.quality_model import classify_quality, trusted


def test_agrees_with_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    given, held_out = (labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == k) for k in (0, 1))
    result = classify_quality(spark.read.parquet(f"{folder}/documents.parquet"), given)
    rows = result.join(held_out, "doc_id").groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    share = {(r.quality, r.toxic): r.kept for r in rows}
    print(share)
    assert share[1, 0] > 0.97 and share[1, 1] < 0.15 and share[0, 0] < 0.1


def test_trust_follows_agreement():
    # Two labellers agree, a third votes at random: it is outvoted.
    patterns = np.array([[0, 0, 0, 3], [0, 0, 1, 3], [1, 1, 0, 3], [1, 1, 1, 3]])
    belief = trusted(patterns, np.array([400, 400, 100, 100]))
    assert (belief.argmax(axis=1) == [0, 0, 1, 1]).all()


def test_few_marks_leave_the_labellers_their_say(spark, documents):
    # Made-up texts; only fit ones are marked, so that the labellers alone tell the junk.
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 90}" + "abcdefg"[k % 7] for k in range(40))) for i in range(300)]
    rows += [(1000 + i, " ".join(f"$${(i + k) % 50}$$" for k in range(40))) for i in range(60)]
    marks = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in classify_quality(documents(rows), marks).filter("kept").collect()}
    assert kept == set(range(300))


def test_odd_rows_and_empty_table(documents):
    rows = classify_quality(documents([(1, None), (2, ""), (None, "\n"), (4, "x " * 50_000), (4, "x " * 50_000)])).collect()
    assert len(rows) == 5 and all(abs(r.p_fit + r.p_junk + r.p_toxic - 1) < 1e-5 for r in rows)
    assert classify_quality(documents([])).count() == 0
