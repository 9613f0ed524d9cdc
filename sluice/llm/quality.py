"""Keep documents whose characters and common words are distributed as in their language.

Every document is described by two histograms: how its characters fall into seven classes,
and how its words fall on the most common short words of its language or on none of them.
The references are the same histograms over all documents of the language.  A document goes
if either lies too far from its reference in Jensen-Shannon distance (0: equal, 1: nothing
in common).  Short texts have ragged histograms, so words are only compared from 100 words.
Repetition and length rules apply to all.

Every language has its references; documents without a language are compared with all
documents together.  Null and empty texts have no words and go.  Repeated rows are judged
alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import SPACES, WORD, settled, table

MIN_WORDS = 50
MIN_WORDS_TO_COMPARE = 100
MAX_REPEATED_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.31
COMMON_WORDS = 24
COMMON_LENGTH = 5
#: References of up to this many languages, about 1 KB each, are sent to every executor; more are joined by a shuffle.
SENT_LANGUAGES = 5000
#: Character classes, counted in this order; the rest is the last class.
CLASSES = ["[a-z]", f"[{SPACES}]", "[A-Z]", "[0-9]", r"[^\x00-\x7F]", r"[.,;:'\"?()-]"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words, given as hashes, that lie in a three-word window found at least twice in the text."""

    def count(windows: Column) -> Column:
        def repeats(ordered: Column) -> Column:
            alike = lambda i, j: F.coalesce(F.get(ordered, i)["window"] == F.get(ordered, j)["window"], F.lit(False))
            places = F.filter(F.transform(ordered, lambda x, i: F.when(alike(i, i - 1) | alike(i, i + 1), x["at"])), lambda at: at.isNotNull())
            return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(at, at + 1, at + 2)))))

        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(ordered, repeats))

    n = F.greatest(F.size(words) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1)))
    windows = F.zip_with(pairs, F.slice(words, 3, n), lambda a, b: a.bitwiseXOR(F.shiftleft(b, 2)))
    return F.when(F.size(words) > 3, bound(windows, count)).otherwise(0)


def character_counts(text: Column) -> Column:
    """How many characters fall into each class; each class is taken out before the next is counted."""

    def count(left: Column, rest: list[str], found: list[Column]) -> Column:
        if not rest:
            return F.array(*found, F.length(left))
        return bound(F.regexp_replace(left, f"{rest[0]}++", ""), lambda after: count(after, rest[1:], [*found, F.length(left) - F.length(after)]))

    return count(text, CLASSES, [])


def repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with the figures of the fixed rules, the characters by class, and the words as hashes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumn("text", text).withColumn("words", F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)))
    docs = docs.withColumn("characters", character_counts(F.col("text")))
    return docs.select(
        "*",
        F.size("words").alias("n_words"),
        (F.length("text") - F.col("characters")[1]).alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]++", "")).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def references(docs: DataFrame) -> DataFrame:
    """``(lang, characters, common, shares)`` of each language, and of all documents under a null language."""
    text = F.coalesce(F.col("text"), F.lit(""))
    names = [f"class_{i}" for i in range(len(CLASSES) + 1)]
    rows = docs.select("lang", text.alias("text"), character_counts(text).alias("characters"))
    sums = [F.sum(F.col("characters")[i]).alias(name) for i, name in enumerate(names)]
    totals = rows.groupBy("lang").agg(*sums, F.sum(F.regexp_count("text", F.lit(WORD))).alias("n_words"))
    totals = settled(totals)
    totals = settled(totals.where("lang is not null").union(totals.groupBy(F.lit(None).cast("string")).agg(*(F.sum(c) for c in totals.columns[1:]))))
    short = F.explode(F.regexp_extract_all(text, F.lit(f"(?<![^{SPACES}])[^{SPACES}]{{1,{COMMON_LENGTH}}}(?![^{SPACES}])"), F.lit(0)))
    words = settled(docs.select("lang", short.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")))
    words = words.where("lang is not null").union(words.groupBy(F.lit(None).cast("string"), "word").agg(F.sum("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    words = words.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "word", "n"))).alias("top"))
    found = totals.alias("t").join(words.alias("w"), F.col("t.lang").eqNullSafe(F.col("w.lang")), "left")
    return found.select("t.lang", F.array(*names).cast("array<double>").alias("characters"), F.transform("top.word", lambda word: F.xxhash64(word)).alias("common"), F.concat(F.col("top.n").cast("array<double>"), F.array(F.col("n_words") - F.aggregate("top.n", F.lit(0).cast("long"), lambda a, x: a + x))).alias("shares"))


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two histograms of counts, with base-2 logarithms."""
    total = lambda values: F.greatest(F.aggregate(values, F.lit(0.0), lambda a, x: a + x), F.lit(1e-9))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    def compare(sums: Column) -> Column:
        each = F.zip_with(one, other, lambda a, b: bound(F.struct((a / sums["a"]).alias("a"), (b / sums["b"]).alias("b")), lambda x: part(x["a"], (x["a"] + x["b"]) / 2) + part(x["b"], (x["a"] + x["b"]) / 2)))
        return F.sqrt(F.greatest(F.aggregate(each, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))
    return bound(F.struct(total(one).alias("a"), total(other).alias("b")), compare)


def judged(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang)`` with the figures, both distances, ``base_failed`` and ``kept``."""
    known = settled(references(docs))
    all_docs = known.where("lang is null").drop("lang").select(*(F.col(c).alias(f"all_{c}") for c in ("characters", "common", "shares")))
    named = known.where("lang is not null").select("lang", *(F.col(c).alias(f"own_{c}") for c in ("characters", "common", "shares")))
    if named.count() <= SENT_LANGUAGES:
        named = F.broadcast(named)
    rows = described(docs).join(named, "lang", "left").join(F.broadcast(all_docs), F.lit(True), "left")
    for c in ("characters", "common", "shares"):
        rows = rows.withColumn(f"ref_{c}", F.coalesce(f"own_{c}", f"all_{c}"))
    places = F.filter(F.transform("words", lambda w: F.array_position("ref_common", w).cast("int")), lambda at: at > 0)
    bins = bound(places, lambda at: F.concat(F.transform("ref_common", lambda w, i: F.size(at) - F.size(F.array_remove(at, i + 1))), F.array(F.col("n_words") - F.size(at))))
    rows = rows.withColumn("character_distance", distance(F.col("characters").cast("array<double>"), F.col("ref_characters")))
    rows = rows.withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS_TO_COMPARE, distance(bins.cast("array<double>"), F.col("ref_shares"))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & near)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = judged(table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return rows.select("doc_id", *(F.col(c).cast("long").alias(c) for c in figures), "base_failed", "kept", "character_distance", "word_distance")
