"""Grouping of spelling variants: rare words next to a much more frequent one.

Every place inside a word is a pair of trie nodes: that of the letters before it in a trie of
all words, and that of the letters after it in a trie of all reversed words. A node's number is
the 64-bit hash of its letters, so all tasks agree on it without a lookup. A word stands in the
pair dictionary once for every place between two letters, and once for every letter left out.
Two words differ by one replaced letter if both stand under one pair by leaving a letter out,
and by one inserted letter if only the longer one leaves a letter out there. So no more words
meet under a pair than there are letters, whatever their number.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n): words of at least `min_length` letters, A-Z in lower case, found `min_count` times or more."""
    text = F.translate(F.col(text_col), UPPER, UPPER.lower())
    words = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))


def pair_dictionary(words: DataFrame) -> DataFrame:
    """Every word under each of its pairs (before, after); `skips` if it leaves a letter out there.

    A letter left out of a run of equal letters gives the same word wherever it is taken from;
    `first` marks the first of such places, so that each neighbour is met once.
    """
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before = F.xxhash64(F.expr("substring(word, 1, at)"))
    letter, previous = F.expr("substring(word, at + 1, 1)"), F.expr("if(at = 0, '', substring(word, at, 1))")
    kept = F.struct(F.xxhash64(F.expr("substring(word, at + 1)")).alias("after"), F.lit(False).alias("skips"), F.lit(False).alias("first"))
    left_out = F.struct(F.xxhash64(F.expr("substring(word, at + 2)")).alias("after"), F.lit(True).alias("skips"),
                        (letter != previous).alias("first"))
    entries = F.when(letter == "", F.array(kept)).otherwise(F.array(kept, left_out))
    return places.select("word", "n", before.alias("before"), F.explode(entries).alias("entry")).select("word", "n", "before", "entry.*")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words differ by one letter, and the most frequent of them.

    `best` is a struct of `rank` (the count, negative) and `word`; of equal counts the first in
    code-point order is taken. Words without neighbours are left out.
    """
    entry = F.struct((-F.col("n")).alias("rank"), "word", "skips", "first")
    groups = (pair_dictionary(words).groupBy("before", "after").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
              .filter(F.size("entries") > 1))
    near = F.expr("""filter(entries, other -> other.word != entry.word
                     and ((entry.skips and other.skips) or (entry.skips and entry.first and not other.skips)
                          or (not entry.skips and other.skips and other.first)))""")
    met = groups.select("entries", F.explode("entries").alias("entry")).select("entry.word", near.alias("near")).filter(F.size("near") > 0)
    return met.groupBy("word").agg(F.sum(F.size("near")).cast("long").alias("n_near"),
                                   F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word"))).alias("best"))


def with_roots(words: DataFrame, ratio: int) -> DataFrame:
    """Add `root`: where following `form` from word to word ends.

    The count grows by `ratio` with every step, which bounds the steps; each round doubles the
    steps already followed.
    """
    links = stored(words.filter("form is not null").select("word", F.col("form").alias("root")))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """The words of all texts, each with the common word that it is a variant of.

    Returns per word: word, form, root, n (occurrences), n_near (words that differ by exactly one
    inserted, deleted or replaced letter) and form_n. `form` is the most frequent of these if it
    is at least `ratio` (2 or more) times as frequent as the word, else null. `root` is the end
    of the chain of forms, the word itself if it has none.

    Null and empty texts have no words; an empty table gives no rows. Repeated rows count as
    often as they occur. Only the text is read, so other columns do not matter.
    """
    words = stored(word_counts(docs, min_length, min_count, text_col))
    is_form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    formed = stored(words.join(neighbours(words), "word", "left").withColumn("best", is_form).select(
        "word", F.col("best.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("best.rank")).alias("form_n")))
    return with_roots(formed, ratio).select("word", "form", "root", "n", "n_near", "form_n")
