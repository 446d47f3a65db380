"""Grouping spelling variants: words that differ by one character, found exactly through the nodes of two tries.

One trie holds the words, the other holds them reversed.  A word cut at some place is a pair of numbers: the node of what
comes before and the reversed node of what comes after.  Words with a replaced character have the same pair around it; a
word with an inserted one has, around that character, the pair of the shorter word's cut.  Joining on the pairs therefore
finds all neighbours without comparing strings, and a pair has at most one word per letter of the alphabet, plus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import JobTables

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A form must be this many times as frequent as its variant.
DOMINANCE = 5
# One in this many runs, chosen by checksum, loses a character.
THINNED = 199
COUNTED_WORDS = 500_000
# Words with the same first letters are numbered by one task.  Shorter beginnings are numbered by their letters, a byte each.
TOP = 6


def read_word(id_: str, run: str) -> str:
    """``run``, less one character where the checksum of id and run says so."""
    h = crc32(f"{id_}:{run}".encode())
    if h % THINNED:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1:]


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of ``docs(id, text)`` and how often they occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for id_, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                # Lower-casing bytes changes A to Z only.
                for run, n in Counter(RUN.findall(text.encode().lower().decode())).items():
                    word = read_word(id_, run)
                    if len(word) >= least_length:
                        counts[word] += n
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select("id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def trie_nodes(words: DataFrame, text: str) -> DataFrame:
    """``word, nodes``: the numbers of the trie nodes on the way to each word, spelt as the expression ``text``.

    ``nodes[i]`` stands for the first i characters: words have the same number there exactly if they begin alike.  Sorted
    words make the trie one path at a time, so a task holds the current path only.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, made = "", [0], TaskContext.get().partitionId() << 32
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                same = 0
                for a, b in zip(last, text):
                    if a != b:
                        break
                    same += 1
                del path[same + 1:]
                for depth in range(same + 1, len(text) + 1):
                    if depth < TOP:
                        # Numbers below zero can't be those of deeper nodes.
                        path.append(-int.from_bytes(text[:depth].encode("latin-1")))
                    else:
                        made += 1
                        path.append(made)
                out.append(path[:])
                last = text
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(out, pa.list_(pa.int64()))], names=["word", "nodes"])

    spelt = words.select("word", F.expr(text).alias("text"))
    dealt = spelt.repartition(F.substring("text", 1, TOP)).sortWithinPartitions("text")
    return dealt.mapInArrow(number, "word string, nodes array<long>")


def neighbours(words: DataFrame, tables: JobTables) -> DataFrame:
    """``word, n_near, near``: how many of ``words(word, n)`` differ by one character, and ``(-n, word)`` of the most frequent.

    Words without neighbours are left out.
    """
    before = tables.write(trie_nodes(words, "word"), "prefixes").withColumnRenamed("nodes", "before")
    after = tables.write(trie_nodes(words, "reverse(word)"), "suffixes").withColumnRenamed("nodes", "after")
    length = F.length("word")
    # A cut lies between two characters, a skip leaves one out.  In a run of equal characters it makes no difference which
    # one goes, so only the first of them stands for a deletion.
    cut = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get("before", i).alias("p"), F.get("after", length - i).alias("s"), F.lit(True).alias("cut"), F.lit(True).alias("first")))
    skip = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        F.get("before", i).alias("p"), F.get("after", length - i - 1).alias("s"), F.lit(False).alias("cut"),
        ((i == 0) | (F.substr("word", i + 1, F.lit(1)) != F.substr("word", i, F.lit(1)))).alias("first")))
    places = (words.join(before, "word").join(after, "word")
              .select("word", "n", F.explode(F.concat(cut, skip)).alias("at")).select("word", "n", "at.*"))
    groups = (places.groupBy("p", "s").agg(F.collect_list(F.struct("word", "n", "cut", "first")).alias("members"))
              .where(F.size("members") > 1))
    # Two skips differ in the character left out; a cut is the skipping word without it.
    near = F.filter("members", lambda x: (x["word"] != F.col("m.word")) & F.when(x["cut"] == F.col("m.cut"), True).otherwise(x["first"] & F.col("m.first")))
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("n"), x["word"].alias("word"))))
    found = groups.select("members", F.explode("members").alias("m")).select(F.col("m.word").alias("word"), near.alias("near"))
    return (found.where(F.size("near") > 0).groupBy("word")
            .agg(F.sum(F.size("near")).cast("long").alias("n_near"), F.min(best).alias("near")))


def roots(forms: DataFrame, tables: JobTables) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word of ``forms(word, form)`` ends.

    Each step doubles the length of chain that a word has followed.
    """
    reached, step = tables.write(forms.select("word", F.col("form").alias("root")), "roots_0"), 0
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(ahead, "root", "left")
        step += 1
        reached = tables.write(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots_{step}")
        tables.drop(f"roots_{step - 1}")
        if not reached.where("moved").limit(1).count():
            return reached.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, dominance: int = DOMINANCE,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lead each frequent word of the texts to the spelling that it is probably a variant of.

    Words are runs of letters, A to Z in lower case, that have ``least_length`` characters and occur ``least_count`` times;
    one run in THINNED loses a character first (see ``read_word``).  Returns ``word, form, root, n, n_near, form_n``, one row
    per word: ``n_near`` words differ from it by one inserted, deleted or replaced character; ``form`` is the most frequent of
    them (the first in code-point order on a tie) if it occurs ``dominance`` times as often, else NULL; ``root`` is where
    following the forms ends, the word itself if it has none.  NULL and empty texts have no words, a NULL id counts as an
    empty one, every repeated row counts, and other columns are ignored.
    """
    tables = JobTables(docs.sparkSession, "spelling")
    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = tables.write(vocabulary(texts, least_length, least_count), "words")
    near = neighbours(words, tables)
    dominated = -F.col("near.n") >= F.col("n") * dominance
    judged = tables.write(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominated, F.col("near.word")).alias("form"), F.when(dominated, -F.col("near.n")).alias("form_n")), "judged")
    ends = roots(judged.where("form IS NOT NULL"), tables)
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
