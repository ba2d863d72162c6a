import random
import re

from cartwheel.llm import near_copies as near_copies_module
from cartwheel.llm.near_copies import near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    """Brute force: all pairs, then repeated relabelling."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_matches_brute_force(documents):
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(60, 200))]
        for _ in range(rng.choice([1, 2, 5, 60])):
            rows.append((len(rows) * 2 + 5, edited(rng, words, rng.randint(0, 3))))
    rng.shuffle(rows)
    rows += [(1000, None), (1001, ""), (1002, "A b"), (1003, "a  B"), (1004, "\n"), (1005, "x " * 4000)]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(documents(rows)).collect()}
    assert found == expected(rows)


def test_repeated_rows_and_missing_ids(documents):
    text = "one two three four five six seven eight"
    rows = near_copies(documents([(4, text), (4, text), (9, text), (None, "other words here")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (4, 4), (4, 4), (9, 4)]


def test_empty_table(documents):
    assert near_copies(documents([])).count() == 0


def test_few_of_many_documents_are_moved(spark):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to every task
    try:
        rows = spark.range(20_000).selectExpr("id", "id % 7 as tie", "repeat('word ', 50) as text")
        wanted = rows.filter("id % 1000 = 3").select("id", "tie")
        picked = near_copies_module._of(rows, wanted)
        assert {r.id for r in picked.collect()} == set(range(3, 20_000, 1000))
        plan = picked._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join Inner") < plan.index("bitmap_construct_agg") and "LeftSemi" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
