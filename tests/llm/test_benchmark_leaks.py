import random

from cartwheel.llm.benchmark_leaks import benchmark_leaks


def similarity(a, b):
    from collections import Counter
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((x & y).values()) / max(sum((x | y).values()), 1)


def test_matches_brute_force(spark, documents):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(300)}" for _ in range(rng.randint(16, 59))] for _ in range(25)]
    rows = []
    for i in range(120):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(0, 80))]
        item = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            item[rng.randrange(len(item))] = "changed"
        low = rng.randint(0, len(words))
        rows.append((i, " ".join(words[:low] + (item if i % 3 else item[:9]) + words[low:]).title()))
    rows += [(500, None), (501, ""), (502, " ".join(items[0])), (503, "w1 " * 5000)]
    rows += [(600 + k, " ".join(item[:-3])) for k, item in enumerate(items)]  # shorter than the item
    want = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        for k, item in enumerate(items):
            best = max((similarity(words[s:s + len(item)], item) for s in range(max(len(words) - len(item), 0) + 1)), default=0)
            if best >= 0.75:
                want[doc_id, k] = round(best, 9)
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_leaks(documents(rows), table).collect()}
    assert found == want and len(want) >= 40 and any(doc_id >= 600 for doc_id, _ in want)


def test_missing_ids_repeated_rows_and_empty_tables(spark, documents):
    text = " ".join(f"v{i}" for i in range(20))
    items = spark.createDataFrame([(1, text), (1, text)], "item_id long, text string")
    rows = benchmark_leaks(documents([(None, text), (3, text), (3, text)]), items).collect()
    assert sorted((r.doc_id or 0, r.start_word) for r in rows) == [(0, 0), (3, 0)]
    assert benchmark_leaks(documents([]), items).count() == 0
    assert benchmark_leaks(documents([(1, text)]), items.limit(0)).count() == 0
