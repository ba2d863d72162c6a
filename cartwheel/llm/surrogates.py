"""Replacement of personal data and secrets by keyed surrogates.

Every detected value gets a made-up one of its type: digits stay digits, letters keep their
case and script, names keep their gender's ending. The same value gets the same surrogate in
every document, and different values never share one; each part of a name has its own, which
also replaces it where the document uses it without a title. Surnames have no gender, so the
members of a family share theirs. A table of all distinct values is checked for collisions, and
those that collide are drawn again, after some draws with more characters. Built-in expressions
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

MALE = r"(?:Mr|Sir|Herr|Monsieur|Señor|Господин)\.? "
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа)\.? "
NAME = r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?"
#: Entity types and their patterns; where two could match, the first is taken.
TYPES = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9A-Fa-f]{32,128}+|(?:AKIA|ASIA)[A-Z0-9]{16}|(?:ghp_|sk-)[A-Za-z0-9]{20,200}+)(?![A-Za-z0-9])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "card": r"(?<![\w.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "man": rf"(?<!\p{{L}}){MALE}{NAME}",
    "woman": rf"(?<!\p{{L}}){FEMALE}{NAME}",
}
ENTITY = "|".join(TYPES.values())
NAMES = ["man", "woman", "surname"]
SAME_LENGTH = 6  # draws before surrogates grow, as their format may have too few
TITLE = f"^(?:{MALE}|{FEMALE})"
LATIN = ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pe", "ra", "si", "ta", "ve", "wi", "jo", "lu"]
CYRILLIC = ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "пе", "ра", "си", "та", "ве", "ви", "жо", "лу"]


def _draw(digest: Column, i: Column, choices: int) -> Column:
    """The i-th number below `choices` (up to 256) from a hex digest of 64 bytes."""
    pair = F.substring(digest, F.pmod(i, F.lit(64)) * 2 + 1, F.lit(2))
    return (F.conv(pair, 16, 10).cast("int") % choices).cast("int")


def _scrambled(value: Column, digest: Column) -> Column:
    """`value` with every digit and letter redrawn in its own alphabet; hex digits stay hex."""
    def of(i: Column, first: int, size: int) -> Column:
        return F.char(_draw(digest, i, size) + first)

    def redraw(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), of(i, ord("0"), 10)).when(c.rlike("[a-z]"), of(i, ord("a"), 26))
                .when(c.rlike("[A-Z]"), of(i, ord("A"), 26)).otherwise(c))
    letters = F.filter(F.split(value, ""), lambda c: c != "")
    hexed = F.array_join(F.transform(letters, lambda c, i: F.hex(_draw(digest, i, 16).cast("long"))), "")
    return F.when(value.rlike("^[0-9A-Fa-f]{32,}$"), F.when(value.rlike("[a-f]"), F.lower(hexed)).otherwise(hexed)).otherwise(
        F.array_join(F.transform(letters, redraw), ""))


def _named(value: Column, kind: Column, digest: Column, attempt: int) -> Column:
    """A made-up name with as many words, in the script of `value`, with the gender's ending."""
    def word(old: Column, w: Column) -> Column:
        cyrillic = old.rlike(r"\p{IsCyrillic}")
        syllables = F.transform(F.sequence(F.lit(0), F.lit(2 + attempt)), lambda i: F.get(
            F.when(cyrillic, F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN))),
            _draw(digest, w * 20 + i, 16)))
        ending = (F.when(kind == "woman", F.when(cyrillic, "на").otherwise("na"))
                  .when(kind == "man", F.when(cyrillic, "н").otherwise("n")).otherwise(""))
        return F.initcap(F.concat(F.array_join(syllables, ""), F.when(w == 0, ending).otherwise("")))
    return F.array_join(F.transform(F.split(value, " "), word), " ")


def _surrogate(key: str, attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), kind, value), 512)
    longer = "0" * max(0, attempt - SAME_LENGTH)
    value = (F.when(kind == "email", F.concat(F.lit(longer), value)).when(kind == "address", F.concat(value, F.lit(".0" * len(longer))))
             .when(~kind.isin(NAMES), F.concat(value, F.lit(longer))).otherwise(value)) if longer else value
    host = F.split_part(value, F.lit("@"), F.lit(2))
    email = F.concat(_scrambled(F.concat(F.split_part(value, F.lit("@"), F.lit(1)), F.lit("@"),
                                         F.split_part(host, F.lit("."), F.lit(1))), digest),
                     F.lit(".example."), F.split_part(host, F.lit("."), F.lit(-1)))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda o, i: (_draw(digest, i, 254) + 1).cast("string")), ".")
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 1)  # a phone number keeps its country code
    phone = F.concat(country, _scrambled(F.substring(value, F.length(country) + 1, F.length(value)), digest))
    prefix = F.regexp_extract(value, "^(AKIA|ASIA|ghp_|sk-)?", 1)
    secret = F.concat(prefix, _scrambled(F.substring(value, F.length(prefix) + 1, F.length(value)), digest))
    return (F.when(kind == "email", email).when(kind == "address", octets).when(kind == "phone", phone)
            .when(kind == "secret", secret).when(kind.isin(NAMES), _named(value, kind, digest, attempt))
            .otherwise(_scrambled(value, digest)))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value): no surrogate twice, none a real value."""
    values = stored(values.distinct())
    real = values.select(F.col("value").alias("surrogate"))
    done, open_, attempt = None, values, 0
    while done is None or open_.take(1):
        drawn = open_.withColumn("surrogate", _surrogate(key, attempt))
        free = drawn.join(real if done is None else real.union(done.select("surrogate")), "surrogate", "left_anti")
        won = (free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("w"))
               .select("w.kind", "w.value", "surrogate"))
        done = stored(won if done is None else done.unionByName(won))
        open_ = values.join(done, ["kind", "value"], "left_anti")
        attempt += 1
    return done


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with personal data and secrets replaced: one row (id, text, n_replaced) per input row.

    Found are e-mail addresses, access keys and tokens, phone, card and social security
    numbers, network addresses, and names after a title, whose parts are then replaced in the
    whole document. `key` decides the surrogates; keep it
    secret. A null text stays null with nothing replaced; an empty one stays empty. Repeated
    rows and null ids are treated like any others. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("tie"), F.col(text_col).alias("text"))
    found = texts.select("id", "tie", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("at", "match"))
    kind = F.coalesce(*(F.when(F.col("match").rlike(f"^(?:{p})$"), F.lit(k)) for k, p in TYPES.items()))
    found = stored(found.withColumn("kind", kind).withColumn("value", F.regexp_replace("match", TITLE, "")))
    named = F.col("kind").isin(NAMES)
    words = F.when(named, F.split("value", " ")).otherwise(F.array("value"))
    pieces = found.select("id", "tie", "at", "kind", F.regexp_extract("match", f"({TITLE})?", 1).alias("title"),
                          F.size(words).alias("words"), F.posexplode(words).alias("nth", "value"))
    pieces = pieces.withColumn("kind", F.when(named & (F.col("nth") == F.col("words") - 1), "surname").otherwise(F.col("kind")))
    table = surrogate_table(pieces.select("kind", "value"), key)
    pieces = pieces.join(table, ["kind", "value"]).groupBy("id", "tie", "at").agg(
        F.first("title").alias("title"), F.first(named).alias("named"),
        F.sort_array(F.collect_set(F.struct("nth", "value", "surrogate"))).alias("pieces"))
    new = pieces.groupBy("id", "tie").agg(
        F.sort_array(F.collect_set(F.struct("at", F.concat("title", F.array_join("pieces.surrogate", " ")).alias("new")))).alias("found"),
        F.flatten(F.sort_array(F.collect_set(F.when(F.col("named"), F.struct("at", "pieces"))))["pieces"]).alias("names"))
    texts = texts.alias("t").join(new.alias("n"), F.expr("t.id <=> n.id and t.tie = n.tie"), "left").select("t.id", "text", "found", "names")
    parts = texts.withColumn("parts", F.when(F.col("found").isNotNull(), F.split("text", ENTITY)))
    # Names hold letters only, and no surrogate equals a real name, so one can be replaced after the other.
    names = F.array_distinct("names.value")
    untitled = F.when(F.size(names) > 0, F.regexp_count(F.array_join("parts", "\n"), F.concat(
        F.lit(r"(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})")))).otherwise(0)

    def cleared(part: Column) -> Column:
        return F.when(untitled > 0, F.aggregate("names", part, lambda text, n: F.regexp_replace(
            text, F.concat(F.lit(r"(?<!\p{L})"), n["value"], F.lit(r"(?!\p{L})")), n["surrogate"]))).otherwise(part)
    filled = F.array_join(F.transform("parts", lambda p, i: F.concat(cleared(p), F.coalesce(F.get(F.col("found"), i)["new"], F.lit("")))), "")
    return parts.select(F.col("id").alias(id_col), F.coalesce(filled, "text").alias("text"),
                        F.when(F.col("found").isNull(), 0).otherwise(F.size("found") + untitled).cast("long").alias("n_replaced"))


def surrogate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal data replaced; set spark.cartwheel.surrogate.key to a secret key."""
    key = spark.conf.get("spark.cartwheel.surrogate.key", "unkeyed")
    return replace_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"), key)
