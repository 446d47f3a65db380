"""Removing repeated and nearly repeated lines with an exact set-similarity join.

A line is the set of its words.  Two lines match when their sets have a Jaccard similarity of at least the
threshold.  With each line's words ordered from rare to frequent, matching lines must share one of their first few
words, so only lines that do are compared.  Positions, lengths and a 128-bit summary of each set rule out nearly all that do not
match, and the words of the few that remain are compared.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import JobTables, settings

SIMILARITY = 0.75
# Word frequencies are counted in a table of this size, which is small enough to be part of the plan.
SLOTS = 1 << 17
CODE_BITS = 57
# More sets than this that share a rare word are first compared with the earliest of them.
LONG_LIST = 100
SUMMARY = ["n", "bits", "more_bits"]
# Rows that no join partner can need are dropped before they are exchanged, however small the tables are.
FILTER_EARLY = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10GB",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
}


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, line, content``: one row per line, from line 0, in lower case and with blanks for tabs."""
    text = F.replace(F.replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def slot(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(SLOTS))


def frequency_classes(lines: DataFrame) -> Column:
    """Array literal with a frequency class (log2 of the count) per slot, from the counts over all lines."""
    counts = lines.select(F.explode(F.split("content", " ")).alias("w")).groupBy(slot(F.col("w")).alias("slot")).count().collect()
    classes = [0] * SLOTS
    for row in counts:
        classes[row["slot"]] = row["count"].bit_length() << CODE_BITS
    return F.from_json(F.lit(json.dumps(classes)), "array<bigint>")


def coded(lines: DataFrame, classes: Column) -> DataFrame:
    """``lines`` with ``codes``, their distinct words as numbers in order of rarity, in place of ``content``.

    ``n`` is the number of words and ``k1`` a hash of the set.
    """
    rarity = lambda w: F.coalesce(F.element_at(classes, slot(w) + 1), F.lit(0))
    code = lambda w: rarity(w).bitwiseOR(F.xxhash64(w).bitwiseAND(F.lit((1 << CODE_BITS) - 1)))
    # Between two blanks is an empty word, which does not count.
    words = F.array_remove(F.array_distinct(F.transform(F.split("content", " "), code)), code(F.lit("")))
    rows = lines.select(*[c for c in lines.columns if c != "content"], F.sort_array(words).alias("codes"))
    return rows.select("*", F.size("codes").alias("n"), F.xxhash64("codes").alias("k1"))


def parity(codes: str, half: int) -> Column:
    """64 of 128 bits, each telling whether an odd number of the words fall on it.

    Every word that only one of two sets has flips one bit, so the sets differ in at least as many words as bits.
    """
    here = lambda c: F.shiftright(c, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(half))
    bit = lambda c: F.call_function("shiftleft", here(c), c.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def possible(a: str, b: str, similarity: float) -> Column:
    """Whether lengths, positions and parity bits let the sets ``a`` and ``b`` match."""
    c = lambda side, name: F.col(f"{side}.{name}")
    n = c(a, "n") + c(b, "n")
    needed = F.ceil(n * (similarity / (1 + similarity)) - 1e-9)
    differ = lambda name: F.bit_count(c(a, name).bitwiseXOR(c(b, name)))
    return ((differ("bits") + differ("more_bits") <= n - needed * 2) & (F.least(c(a, "n"), c(b, "n")) >= F.greatest(c(a, "n"), c(b, "n")) * similarity - 1e-9)
            & (F.least(c(a, "n") - c(a, "at"), c(b, "n") - c(b, "at")) >= needed))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the lines of every document that match an earlier line, in order of id and line number.

    Returns ``id, n_lines, n_removed, removed_lines`` (numbers from 0), one row per distinct id.  Lines are judged
    on the input, so a line goes even if the earlier one goes too.  Lines of any length are compared, and
    empty lines stay.  NULL and empty texts have one empty line.  Rows that repeat an id count as
    one document, and lines at the same place in them do not remove each other; rows without an id are
    one document before all others.  Other columns are ignored.
    """
    tables = JobTables(docs.sparkSession, "line_dedup")
    texts = lines_of(docs, id_col, text_col)
    classes = frequency_classes(texts)
    prefix = F.slice("codes", 1, F.greatest(F.col("n") - F.ceil(F.col("n") * similarity - 1e-9) + 1, F.lit(1)).cast("int"))
    # Sets meet by 31 bits of a word's hash; the few that meet by chance are told apart later.
    short = F.transform(prefix, lambda c: F.shiftright(c, 20).bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    # Different sets of n and n + 1 words reach the threshold only if n / (n + 1) does.
    compared = F.col("n") + 1 >= F.lit(1 / (1 - similarity) - 1e-6)
    lines = coded(texts, classes).select("id", "line", "n", "k1", parity("codes", 0).alias("bits"), parity("codes", 1).alias("more_bits"),
                                         F.when(compared, short).alias("prefix"))
    coded_lines = tables.write(lines, "coded_lines")
    # Equal lines form one set; the first place it occurs at decides for all.
    sets = (coded_lines.where("n > 0").groupBy("k1", *SUMMARY, "prefix")
            .agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("copies")))
    # Numbers that count up take less room in an exchange than hashes.
    sets = tables.write(sets.withColumn("set", F.monotonically_increasing_id()), "sets")
    lines = tables.write(coded_lines.select("id", "line", "k1"), "lines")
    tables.drop("coded_lines")
    key = ["set", *SUMMARY]

    def matching(pairs: DataFrame, name: str) -> DataFrame:
        """The later set of each of ``pairs(set, other)`` that match, compared word by word."""
        pairs = tables.write(pairs.distinct(), f"{name}_pairs")
        wanted = tables.write(pairs.select("set").union(pairs.select("other")).distinct(), f"{name}_wanted")
        # Spark filters the other side of a join early only if this side has a condition, so both have one that always holds.
        with settings(docs.sparkSession, FILTER_EARLY):
            places = sets.select("set", "k1", "first").join(wanted.where("set >= 0"), "set")
            places = tables.write(places.select("set", "k1", "first", F.xxhash64("first.id", "first.line").alias("place")), f"{name}_places")
            found = texts.withColumn("place", F.xxhash64("id", "line")).join(
                places.where("place <> 0 OR place = 0").select("place", "set", "first", F.col("k1").alias("_k1")), "place")
            # Not written as an equation, which would become a key of the join and be computed for all lines.
            found = coded(found.select("content", "set", "first", "_k1"), classes).where(F.col("k1").bitwiseXOR(F.col("_k1")) == 0)
            full = tables.write(found.select("set", "first", "codes").dropDuplicates(["set"]), f"{name}_sets")
        other = full.select(F.col("set").alias("other"), F.col("codes").alias("others"), F.col("first").alias("other_first"))
        both = pairs.join(full, "set").join(other, "other")
        shared = F.size(F.array_intersect("codes", "others"))
        alike = shared >= (F.size("codes") + F.size("others") - shared) * (similarity - 1e-9)
        later = F.when(F.col("first") > F.col("other_first"), F.col("set")).when(F.col("first") < F.col("other_first"), F.col("other"))
        matched = tables.write(both.where(alike).select(later.alias("set")).where("set IS NOT NULL").distinct(), name)
        tables.drop(*(f"{name}_{part}" for part in ("pairs", "wanted", "places", "sets")))
        return matched

    def meeting(some: DataFrame, others: DataFrame, apart: Column) -> DataFrame:
        joined = some.alias("a").join(others.alias("b"), (F.col("a.code") == F.col("b.code")) & apart & possible("a", "b", similarity))
        return joined.select(F.col("a.set").alias("set"), F.col("b.set").alias("other"))

    # One earlier match is enough for a line to go.  Where many sets share the last of their first words, as variants of
    # one line do, all are compared with the earliest, and those that match it are not compared with each other.
    last = sets.where("prefix IS NOT NULL").select(*key, "first", F.element_at("prefix", -1).alias("code"), (F.size("prefix") - 1).alias("at"))
    heads = last.groupBy("code").agg(F.min(F.struct("first", *key, "at")).alias("head"), F.count(F.lit(1)).alias("members"))
    heads = heads.where(F.col("members") > LONG_LIST).select("code", "head.*")
    early = matching(meeting(last, heads, F.col("a.set") != F.col("b.set")), "matched_first").withColumn("gone", F.lit(True))
    entries = sets.join(early, "set", "left").select(*key, F.col("gone").isNotNull().alias("gone"), F.posexplode("prefix").alias("at", "code"))
    rest = meeting(entries, entries, (F.col("a.set") < F.col("b.set")) & ~(F.col("a.gone") & F.col("b.gone")))
    # Nearly all of these pairs match, so each set is compared with one earlier set before any others.
    rest = tables.write(rest.distinct(), "possible_pairs")
    starts = sets.select("set", "first")
    placed = rest.join(starts, "set").join(starts.select(F.col("set").alias("other"), F.col("first").alias("other_first")), "other")
    swapped = F.col("first") < F.col("other_first")
    placed = placed.where("first <> other_first").select(F.when(swapped, F.col("other")).otherwise(F.col("set")).alias("set"),
                                                         F.when(swapped, F.col("set")).otherwise(F.col("other")).alias("other"))
    placed = tables.write(placed.join(early, "set", "left_anti"), "placed_pairs")
    one = matching(placed.groupBy("set").agg(F.min("other").alias("other")), "matched_one")
    others = matching(placed.join(one, "set", "left_anti"), "matched_others")
    gone = early.select("set").union(one).union(others).distinct().withColumn("gone", F.lit(True))

    # A set without an earlier match keeps the line where it occurs first.
    decided = sets.join(gone, "set", "left").where("gone OR copies > 1").select("k1", "first", F.coalesce("gone", F.lit(False)).alias("gone"))
    judged = lines.join(decided, "k1", "left")
    later = F.coalesce(F.col("gone") | (F.struct("id", "line") > F.col("first")), F.lit(False))
    return (judged.groupBy("id").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(later).alias("n_removed"),
                                     F.sort_array(F.collect_list(F.when(later, F.col("line")))).alias("removed_lines"))
            .withColumnRenamed("id", id_col))


def without_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines listed by ``repeated_lines`` taken out of their texts."""
    gone = repeated.where("n_removed > 0").select(F.col(id_col).alias("_id"), F.col("removed_lines").alias("_gone"))
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept)
    return docs.join(gone, F.col(id_col) == F.col("_id"), "left").withColumn(text_col, text).select(*docs.columns)
