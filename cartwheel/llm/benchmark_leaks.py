"""Benchmark items that leaked into documents.

Documents are compared with items in windows of the item's own size, shorter ones as a whole. Only a window that holds
enough of the benchmark's shingles can reach the wanted similarity, so only those get a
SimHash fingerprint. Fingerprints are matched by blocks: two that differ in at most 23 of 64
bits differ in at most 2 bits of one of 8 blocks, so looking up every item's block values
within 2 bits finds them all. A match counts after its shingles have been compared exactly,
each weighted by how often it occurs. Built-in expressions only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import corpus, stored

SHINGLE = 5
SIMILARITY = 0.75
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Values that differ from 0 in at most BLOCK_RADIUS of BLOCK_BITS bits.
NEAR = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def with_words(texts: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), "")
    return texts.withColumn("words", words).filter(F.size("words") >= SHINGLE)


def shingles(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE))))


def placed_shingles(texts: DataFrame) -> DataFrame:
    """(id, tie, n, at, shingle): every shingle with its place, hashed as by `shingles`.

    The words side by side stay inside generated code, which a function over arrays would leave.
    """
    count = F.greatest(F.col("n") - (SHINGLE - 1), F.lit(0))
    side_by_side = F.arrays_zip(*(F.slice("words", F.lit(k), count).alias(f"w{k}") for k in range(1, SHINGLE + 1)))
    words = F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), "")
    return (texts.select("id", "tie", words.alias("words")).select("id", "tie", "words", F.size("words").alias("n"))
            .select("id", "tie", "n", F.posexplode(side_by_side).alias("at", "w"))
            .select("id", "tie", "n", "at", F.xxhash64("w.*").alias("shingle")))


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles, counted as often as they occur."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), majority), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def blocks(print_: Column) -> Column:
    """The fingerprint's blocks, each with its number in the higher bits."""
    return F.array(*(F.shiftrightunsigned(print_, BLOCK_BITS * b).bitwiseAND(F.lit(2**BLOCK_BITS - 1)) + F.lit(b << BLOCK_BITS)
                     for b in range(BLOCKS)))


def shared_weight(a: Column, b: Column) -> Column:
    """Number of shingles two arrays share, each as often as both hold it."""
    def times(array: Column, x: Column) -> Column:
        return F.size(F.filter(array, lambda y: y == x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
                    text_col: str = "text") -> DataFrame:
    """(id, item, start_word, similarity) for every document that holds a near-copy of an item.

    A near-copy is a window of as many words as the item, or a whole shorter text, whose five-word shingles (lower-cased)
    have a weighted similarity of at least 0.75 with the item's; each document and item give
    their best window. Items and texts that are null, empty or under five words match nothing.
    Repeated documents or items with one id give one row; ids may be null. Other columns are
    ignored.
    """
    items = with_words(corpus(benchmark, item_col, text_col)).withColumn("item_shingles", shingles(F.col("words")))
    items = stored(items.select(F.col("id").alias("item"), F.size("words").alias("size"), "item_shingles").distinct())
    known = stored(items.select(F.explode("item_shingles").alias("shingle"), "size").distinct())
    texts = corpus(docs, id_col, text_col).withColumn("id", F.coalesce(F.col("id").cast("long"), F.lit(-2**63)))
    hits = (placed_shingles(texts)
            .join(known, "shingle").groupBy("id", "tie", "n", "size").agg(F.sort_array(F.collect_set("at")).alias("at")))
    # A window may start at a known shingle, if enough of those follow within its size. A text
    # shorter than that is its own only window.
    least = F.ceil(SIMILARITY * (F.col("size") - (SHINGLE - 1))).cast("int")
    starts = F.filter("at", lambda p, i: F.coalesce(F.get(F.col("at"), i + least - 1) <= p + F.col("size") - SHINGLE, F.lit(False)))
    starts = F.array_distinct(F.transform(starts, lambda p: F.greatest(F.least(p, F.col("n") - F.col("size")), F.lit(0))))
    windows = stored(hits.select("id", "tie", "size", F.explode(starts).alias("start")))
    per_text = windows.groupBy("id", "tie").agg(F.collect_list(F.struct("size", "start")).alias("windows"))
    prints = (with_words(texts.join(per_text, ["id", "tie"])).select("id", "words", F.explode("windows").alias("w"))
              .select("id", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.size")).alias("window"))
              .withColumn("shingles", shingles(F.col("window"))).drop("window")
              .withColumn("print", fingerprint(F.col("shingles"))))
    prints = stored(prints.distinct())
    item_blocks = items.withColumn("item_print", fingerprint(F.col("item_shingles"))).select(
        "*", F.explode(blocks(F.col("item_print"))).alias("b"))
    near = item_blocks.select("item", "size", "item_shingles", "item_print", F.explode(F.transform(
        F.array(*map(F.lit, NEAR)), lambda x: F.col("b").bitwiseXOR(x.cast("long")))).alias("block"))
    pairs = (prints.select("*", F.explode(blocks(F.col("print"))).alias("block")).join(near, ["size", "block"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .drop("block", "print", "item_print").distinct())
    both = shared_weight(F.col("shingles"), F.col("item_shingles"))
    alike = pairs.withColumn("both", both).withColumn("similarity", F.col("both") / (F.size("shingles") + F.size("item_shingles") - F.col("both")))
    best = (alike.filter(F.col("similarity") >= SIMILARITY).groupBy("id", "item")
            .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best")))
    return best.select(F.when(F.col("id") != F.lit(-2**63), F.col("id")).alias(id_col), F.col("item").alias(item_col),
                       (-F.col("best.col2")).cast("long").alias("start_word"), F.col("best.similarity").alias("similarity"))


def leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and the place."""
    return benchmark_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
