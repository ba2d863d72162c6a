"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once. Quantile sketches of the measures, merged from all tasks, give
each language and source its own fences in place of fixed cutoffs; a document outside a fence
is rejected. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Measures with the room that a fence always leaves above (or below) the middle half.
ROOM = {"symbols_per_word": 0.15, "capital_share": 0.15, "repeated_line_share": 0.3, "word_length": 2.0}
TWO_SIDED = ("word_length",)
FENCE = 3.0  # spreads of the middle half between it and a fence
MIN_GROUP = 500  # documents below which a language and source use the fences of the language


def ordered_windows(hashes: Column) -> Column:
    """Window hashes with their positions, equal hashes side by side."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with a column `measures` (counts of each text and the shares that are fenced)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumn("measures", F.struct(
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")))
    m = F.col("measures")
    n = F.size(m["words"])
    out = out.withColumn("measures", F.struct(
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join(m["words"], "")).cast("long").alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_capitals"].alias("n_capitals"),
        F.size(m["lines"]).alias("n_lines"),
        (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1),
                                        lambda i: F.xxhash64(F.slice(m["words"], i, F.lit(WINDOW))))).alias("windows")))
    # Only texts that repeat a window at all are looked at more closely.
    out = out.withColumn("measures", m.withField("windows", F.when(
        F.size(F.array_distinct(m["windows"])) < F.size(m["windows"]), ordered_windows(m["windows"]))))
    w = m["windows"]
    out = out.withColumn("measures", m.withField("windows", F.sort_array(F.transform(
        F.filter(w, lambda x, i: F.coalesce(x["h"] == F.get(w, i - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(w, i + 1)["h"], F.lit(False))), lambda x: x["i"]))))
    repeated = F.aggregate(F.transform(w, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(w, i + 1) - p, F.lit(WINDOW)))),
                           F.lit(0), lambda a, b: a + b)
    words = F.greatest(m["n_words"], F.lit(1))
    return out.withColumn("measures", F.struct(
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"),
        (m["n_symbols"] / words).alias("symbols_per_word"),
        (m["n_capitals"] / F.greatest(m["word_chars"], F.lit(1))).alias("capital_share"),
        (m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))).alias("repeated_line_share"),
        (m["word_chars"] / words).alias("word_length")))


def fences(texts: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group columns, fences): lowest and highest allowed value of each measure.

    Sketches are built per group and merged to the first group column and to everything, for
    groups of too few documents.
    """
    names = [f"g{i}" for i in range(len(group_cols))]
    passed = texts.filter(~base_failed()).select(*(F.col(c).alias(n) for c, n in zip(group_cols, names)), "measures")
    groups = passed.groupBy(*names).agg(F.count("*").alias("n"), *(
        F.kll_sketch_agg_double(F.col("measures")[c]).alias(c) for c in ROOM))
    groups = stored(groups.withColumn("any", F.lit(0)))

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*(F.col(k).alias(f"{prefix}_{k}") for k in keys)).agg(
            F.sum("n").alias(f"{prefix}_n"), *(F.kll_merge_agg_double(c).alias(f"{prefix}_{c}") for c in ROOM))

    out = (groups.join(merged(names[:1], "wide"), F.col("g0").eqNullSafe(F.col("wide_g0")))
           .join(merged(["any"], "all"), F.col("any") == F.col("all_any")))

    def fence(c: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(c)).when(F.col("wide_n") >= MIN_GROUP, F.col(f"wide_{c}")).otherwise(F.col(f"all_{c}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(FENCE * (high - low), F.lit(ROOM[c]))
        return F.struct((low - room if c in TWO_SIDED else F.lit(float("-inf"))).alias("low"), (high + room).alias("high")).alias(c)

    return stored(out.select(*names, F.struct(*(fence(c) for c in ROOM)).alias("fences")))


def base_failed() -> Column:
    m = F.col("measures")
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def judged(texts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Measured `texts` with base_failed and kept (inside every fence of its group)."""
    limits = fences(texts, group_cols)
    same = [F.col(c).eqNullSafe(F.col(f"g{i}")) for i, c in enumerate(group_cols)]
    m, f = F.col("measures"), F.col("fences")
    inside = F.lit(True)
    for c in ROOM:
        inside &= F.coalesce(m[c].between(f[c]["low"], f[c]["high"]), F.lit(True))
    return (texts.join(limits, same, "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & inside).drop("fences", *(f"g{i}" for i in range(len(group_cols)))))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts and verdict of every document: one row per input row.

    A document fails outright with fewer than 10 words, or with over 20 percent of its words
    in five-word windows that the text repeats. The others are kept if every measure lies
    within the fences of their language and source. A null or empty text has no words and
    fails. Nulls in the group columns form groups of their own. Repeated rows are judged
    alike. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        *(F.col(c).alias(f"group{i}") for i, c in enumerate(group_cols)))
    names = [f"group{i}" for i in range(len(group_cols))]
    out = judged(stored(measured(texts).drop("text")), names)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return out.select(F.col("id").alias(id_col), *(F.col("measures")[c].alias(c) for c in counts), "base_failed", "kept")


def quality_filter(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The rows of `docs` that `quality_verdicts` would keep, unchanged."""
    everything = F.struct(*(docs[f"`{c}`"].alias(c) for c in docs.columns)).alias("row")
    texts = docs.select(everything, F.col(text_col).alias("text"), *(F.col(c).alias(f"group{i}") for i, c in enumerate(group_cols)))
    names = [f"group{i}" for i in range(len(group_cols))]
    return judged(stored(measured(texts).drop("text")), names).filter("kept").select("row.*")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return quality_verdicts(spark.read.parquet(f"{base_dir}/documents.parquet"))
