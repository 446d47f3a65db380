"""Personal data in texts: strict formats, and looser candidates judged by boosted trees.

Strict patterns with a check of their own (Luhn, number ranges) are always personal data.  High-recall generators
also propose looser, possibly overlapping spans, such as phone numbers without a country code or spelled-out
mail addresses.  Gradient-boosted trees judge those by format and context.  They learn from the
spans whose checks pass or fail, and a span is added if its score reaches a threshold calibrated on spans kept
back from training.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import JobTables

# Look-behinds and possessive repeats keep matching linear on very long runs of one character class;
# \G lets a match start right where the last one ended.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "number": r"(?:(?<![0-9])|\G)[(]?[0-9](?:[\x20().-]{0,2}[0-9]){7,}+",
    "address": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]++)++",
}
CONTEXT = 24
CUES = r"(?i)(phone|tel|call|fax|mobile|card|visa|account|mail|contact|write to|address|host|server)"
FEATURES = ["length", "digits", "letters", "blanks", "dots", "dashes", "brackets", "groups", "luhn", "cue", "after_letter", "before_letter"]
LEAST_OF_EACH = 50
PRECISION = 0.98


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, value>>`` of all matches, in code points.

    The texts between matches come from splitting at them, so adding up lengths gives every position.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(between, found, lambda b, v: F.struct(F.length(b).cast("long").alias("gap"), v.alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a digit string's check digit is right."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    each = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    n = F.length(digits_of(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(digits_of(value))).otherwise(False)
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def kinded(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def features(spans: DataFrame) -> DataFrame:
    """Format and context of ``spans(value, before, after)`` as numbers."""
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    flag = lambda c: c.cast("double")
    return spans.withColumns({
        "length": F.length("value").cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "blanks": count(r"\x20"), "dots": count(r"\."), "dashes": count("-"), "brackets": count(r"[()\[\]]"), "groups": count("[0-9]+"),
        "luhn": flag(passes_luhn(digits_of(F.col("value")))), "cue": flag(F.col("before").rlike(CUES)),
        "after_letter": flag(F.col("before").rlike("[A-Za-z]$")), "before_letter": flag(F.col("after").rlike("^[A-Za-z]"))})


def judged(candidates: DataFrame, tables: JobTables) -> DataFrame:
    """The unlabelled ``candidates`` that boosted trees take for personal data.

    All labelled ones (``label`` 1 or 0) count: four fifths train the trees, and every fifth is kept back to find the
    lowest score from which at least PRECISION of them are right.  Without LEAST_OF_EACH of both kinds nothing is added.
    """
    nothing = candidates.where("false")
    labelled = features(candidates.where("label IS NOT NULL"))
    labelled = tables.write(labelled.select("row", "start", "label", *FEATURES), "labelled")
    seen = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if min(seen.get(0, 0), seen.get(1, 0)) < LEAST_OF_EACH:
        return nothing
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    kept_back = F.pmod(F.xxhash64("start", "row"), F.lit(5)) == 0
    trees = GBTClassifier(labelCol="label", maxDepth=4, maxIter=10, seed=1).fit(vector.transform(labelled.where(~kept_back)))
    scored = lambda rows: trees.transform(vector.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    bins = (scored(labelled.where(kept_back)).groupBy(F.floor(F.col("score") * 100).alias("bin"))
            .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("bin")).collect())
    threshold, right, n = None, 0, 0
    for b in bins:
        right, n = right + b["right"], n + b["n"]
        if right >= PRECISION * n:
            threshold = b["bin"] / 100
    if threshold is None:
        return nothing
    return scored(features(candidates.where("label IS NULL"))).where(F.col("score") >= max(threshold, 0.5)).select(*candidates.columns)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every row's whole text.

    Returns ``id, base, added``, one row per input row: arrays of ``struct<kind, start, end, value>`` with positions in
    code points, end exclusive.  ``base`` holds the strict formats by kind (email, ip, card, phone) and start, ``added`` the
    candidates that the trees accept and that overlap no base span.  NULL and empty texts have none; repeated rows are
    judged alike; other columns are ignored.
    """
    tables = JobTables(docs.sparkSession, "pii")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A text without a digit or an at sign, written out or not, has no candidate at all.
    some = F.when(text.rlike(r"[0-9@]|[(\[](?:at|AT)[)\]]"), text).otherwise("")
    rows = docs.select(F.col(id_col).alias("id"), some.alias("text"))
    patterns = {**STRICT, **LOOSE}
    rows = rows.select("id", "text", *(kinded(matches(F.col("text"), p), k).alias(k) for k, p in patterns.items()))
    near = lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "value")),
                              F.substring("text", F.greatest(s["start"] - CONTEXT + 1, F.lit(1)).cast("int"), F.least(s["start"], F.lit(CONTEXT)).cast("int")).alias("before"),
                              F.substring("text", (s["end"] + 1).cast("int"), F.lit(CONTEXT)).alias("after"))
    valid = lambda kind: F.filter(kind, lambda s: is_valid(kind, s["value"]))
    invalid = lambda kind: F.filter(kind, lambda s: ~is_valid(kind, s["value"]) & (F.length(s["value"]) >= 7))
    rows = rows.select("id", "text", F.concat(*map(valid, STRICT)).alias("base"), F.concat(*map(invalid, STRICT)).alias("failed"), F.concat(*LOOSE).alias("loose"))
    apart = lambda s, others: ~F.exists(others, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    outside = lambda spans: F.transform(F.filter(spans, lambda s: apart(s, F.col("base"))), near)
    # What fails as a card or address but may be a phone number, or the end of one, teaches nothing; one inside a word is none.
    in_word = lambda s: s["before"].rlike("[A-Za-z]$") | s["after"].rlike("^[A-Za-z]")
    hopeless = lambda s: in_word(s) | ~F.length(digits_of(s["value"])).between(F.when(s["kind"] == "card", 1).otherwise(8), 15)
    rows = rows.select("id", "base", F.transform("base", near).alias("right"), F.filter(outside("failed"), hopeless).alias("wrong"),
                       outside("loose").alias("open"))
    found = tables.write(rows.withColumn("row", F.monotonically_increasing_id()), "found")

    of = lambda c, label: found.select("row", F.inline(c)).withColumn("label", F.lit(label).cast("int"))
    accepted = judged(of("right", 1).union(of("wrong", 0)).union(of("open", None)), tables)
    added = accepted.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("added"))
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,value:string>>)")
    return found.join(added, "row", "left").select(F.col("id").alias(id_col), "base", F.coalesce("added", none).alias("added"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span's value replaced by its kind in brackets."""
    return F.aggregate(spans, text, lambda t, s: F.replace(t, s["value"], F.concat(F.lit("["), s["kind"], F.lit("]"))))
