"""Find and redact personal data with strict rules and gradient-boosted candidates.

Strict rules find e-mail addresses, IP addresses, payment cards and international
phone numbers.  Looser generators propose further spans: numbers in groups, written-out
addresses, and long keys.  Boosted trees judge each proposal by its format and the
characters around it.

There are no hand-made labels.  The trees learn which proposals a strict rule or an
assignment such as ``token = ...`` confirms, but do not see the marks that confirm
them: a phone number's international prefix is cut off before its format is described,
so the same number without a prefix looks alike.  Formats are small whole numbers, so
all proposals of the corpus shrink to one table of distinct formats with counts.  A
third of the documents is held back to set each generator's threshold, the lowest at
which at least nine in ten accepted proposals are confirmed ones.

Everything is built from column expressions on one row, so no text is shuffled.  Offsets
count code points and ends are exclusive.  Null and empty texts have no spans; repeated
rows each get their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import fold, settled, table

# Each pattern consumes a run of characters once, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)(?:\.|$)){4}$"

GENERATORS = {
    "number": r"(?<![0-9A-Za-z+(])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++",
    "key": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
}
ASSIGNED = r"(?i)(?:token|secret|password|passwd|key)[\"']?\s*[:=]\s*[\"']?$"
CUE = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|card|account)\W{0,3}$"
FORMAT = ["kind", "digits", "groups", "first", "last", "dots", "dashes", "brackets", "checked", "letters", "mixed", "cue", "glued"]
PRECISION = 0.9
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches with their offsets and up to 24 characters on either side."""

    def locate(hits: Column, gaps: Column) -> Column:
        def add(seen: Column, i: Column) -> Column:
            start = seen["at"] + F.length(gaps[i])
            end = start + F.length(hits[i])
            span = F.struct(start.alias("start"), end.alias("end"), hits[i].alias("value"), F.right(gaps[i], F.lit(24)).alias("before"), F.left(gaps[i + 1], F.lit(24)).alias("after"))
            return F.struct(end.alias("at"), F.array_append(seen["found"], span).alias("found"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, add, lambda seen: seen["found"])

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = bound(hits, lambda h: F.when(F.size(h) > 0, bound(F.split(text, pattern, -1), lambda gaps: locate(h, gaps))))
    return F.coalesce(found, F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    return F.length(digits(value)).between(13, 19) & F.call_function("luhn_check", digits(value))


def is_ip(value: Column) -> Column:
    return value.rlike(OCTETS)


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


STRICT = {"email": (EMAIL, None), "ip": (IP, is_ip), "card": (CARD, is_card), "phone": (PHONE, is_phone)}


def strict_spans(text: Column, kind: str) -> Column:
    pattern, accept = STRICT[kind]
    found = matches(text, pattern)
    return F.filter(found, lambda x: accept(x["value"])) if accept else found


def described(kind: str, x: Column) -> Column:
    """The format and surroundings of a proposal as small whole numbers, without the marks that confirm it."""
    value = F.regexp_replace(x["value"], r"^[(]?\+[0-9]{1,3}[\x20-]?", "") if kind == "number" else x["value"]
    count = lambda pattern: F.least(F.regexp_count(value, F.lit(pattern)), F.lit(20))
    figures = {
        "kind": F.lit(list(GENERATORS).index(kind)),
        "digits": count("[0-9]"),
        "groups": count("[0-9]++"),
        "first": F.least(F.length(F.regexp_extract(value, "[0-9]++", 0)), F.lit(20)),
        "last": F.least(F.length(F.regexp_extract(value, "[0-9]++$", 0)), F.lit(20)),
        "dots": count(r"\.|dot"),
        "dashes": count("-"),
        "brackets": count("[(]"),
        "checked": (is_card(value) | is_ip(value)).cast("int"),
        "letters": F.least(F.length(F.regexp_replace(value, "[^A-Za-z]", "")), F.lit(20)),
        "mixed": (value.rlike("[a-z]") & value.rlike("[A-Z]")).cast("int"),
        "cue": x["before"].rlike(CUE).cast("int"),
        "glued": x["after"].rlike("^[A-Za-z0-9]").cast("int"),
    }
    return F.struct(*(figures[name].cast("int").alias(name) for name in FORMAT))


def confirmed(kind: str, x: Column) -> Column:
    value = x["value"]
    if kind == "contact":
        return value.rlike(f"^{EMAIL}$")
    if kind == "key":
        return x["before"].rlike(ASSIGNED)
    return (value.rlike(f"^{PHONE}$") & is_phone(value)) | (value.rlike(f"^{CARD}$") & is_card(value)) | is_ip(value)


def formats(docs: DataFrame) -> DataFrame:
    """Every distinct format among the corpus's proposals, with how often it occurs, by class and part."""
    held = (fold("doc_id", 3) == 0).alias("held")
    proposals = F.concat(
        *(
            F.transform(matches(F.col("text"), pattern), lambda x: F.struct(described(kind, x).alias("format"), confirmed(kind, x).cast("double").alias("label")))
            for kind, pattern in GENERATORS.items()
        )
    )
    each = docs.select(F.coalesce(held, F.lit(False)).alias("held"), F.explode(proposals).alias("x")).select("held", "x.format.*", "x.label")
    return settled(each.groupBy("held", "label", *FORMAT).agg(F.count("*").cast("double").alias("n")))


def tree_columns(model: GBTClassificationModel, figures: Column) -> Column:
    """The trees as one expression that gives the probability of the positive class."""

    def read(lines: Iterator[str]) -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, most = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        below = read(lines)
        next(lines)
        return F.when(figures[FORMAT[int(feature)]] <= float(most), below).otherwise(read(lines))

    trees = re.split(r"\n\s*Tree \d+ \(weight (\S+)\):\n", model.toDebugString)[1:]
    margin = F.lit(0.0)
    for weight, tree in zip(trees[::2], trees[1::2]):
        margin += float(weight) * read(line.strip() for line in tree.splitlines())
    return 1 / (1 + F.exp(-2 * margin))


def fit(docs: DataFrame) -> Callable[[Column], dict[str, Column]]:
    """Learn from all of ``docs`` and return a function from a text column to the extra spans of each generator."""
    seen = formats(docs)
    learnt = seen.where("not held")
    if learnt.select("label").distinct().count() < 2:
        return lambda text: {kind: F.array().cast(f"array<{SPAN}>") for kind in GENERATORS}
    vectors = VectorAssembler(inputCols=FORMAT, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
    model = trees.fit(vectors.transform(learnt.groupBy("label", *FORMAT).agg(F.sum("n").alias("n"))))
    scored = seen.where("held").select("kind", "label", "n", tree_columns(model, F.struct(*FORMAT)).alias("score"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    precision = F.sum(F.col("n") * F.col("label")).over(above) / F.sum("n").over(above)
    limits = scored.withColumn("precision", precision).where(F.col("precision") >= PRECISION).groupBy("kind").agg(F.min("score").alias("limit"))
    limit = {row.kind: row.limit for row in limits.collect()}

    def extra(text: Column) -> dict[str, Column]:
        found = {}
        for number, (kind, pattern) in enumerate(GENERATORS.items()):
            least = limit.get(number, 2.0)
            accept = lambda x: bound(described(kind, x), lambda figures: tree_columns(model, figures)) >= least - 1e-9
            found[kind] = F.filter(matches(text, pattern), accept)
        return found

    return extra


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``spans``: one array of spans for each strict kind and each generator."""
    extra = fit(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = docs.withColumn("strict", F.struct(*(strict_spans(text, kind).alias(kind) for kind in STRICT)))
    base = F.concat(*(F.col("strict")[kind] for kind in STRICT))
    # A longer span that holds a strict one stays, as the rest of it may be secret too.
    apart = lambda x: ~F.exists(base, lambda b: (b["start"] <= x["start"]) & (x["end"] <= b["end"]))
    added = [F.filter(spans, apart).alias(kind) for kind, spans in extra(text).items()]
    return strict.withColumn("spans", F.struct("strict.*", *added)).drop("strict")


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    each = [F.transform(spans[kind], lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"])) for kind in kinds]
    return F.array_join(F.concat(*each), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = with_spans(table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, strict = F.col("spans"), list(STRICT)
    counts = [F.size(spans[kind]).cast("long").alias(f"n_{kind}") for kind in strict]
    digest = F.sha2(listed(spans, strict).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed(spans, [*strict, *GENERATORS]).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets; overlapping spans become one."""
    columns = docs.columns
    inner = docs.select(F.struct(*columns).alias("row"), "doc_id", "text")
    found = with_spans(inner)
    kinds = [*STRICT, *GENERATORS]
    marks = F.array_sort(F.concat(*(F.transform(F.col("spans")[k], lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(k).alias("kind"))) for k in kinds)))

    def replace(seen: Column, x: Column) -> Column:
        gap = F.substr("text", seen["at"] + 1, x["start"] - seen["at"])
        text = F.when(x["start"] >= seen["at"], F.concat(seen["text"], gap, F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise(seen["text"])
        return F.struct(F.greatest(seen["at"], x["end"]).alias("at"), text.alias("text"))

    rest = lambda seen: F.concat(seen["text"], F.substr("text", seen["at"] + 1))
    clean = F.aggregate("marks", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace, rest)
    clean = F.when(F.size("marks") > 0, clean).otherwise(F.col("text")).alias("text")
    return found.withColumn("marks", marks).select(*(clean if c == "text" else F.col("row")[c].alias(c) for c in columns))
