"""Packing tokenised documents into sequences of bounded length, with almost no padding."""

from __future__ import annotations

import base64
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import JobTables

# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
ID_BYTES = 4
PLACES = T.StructType([
    T.StructField("length", T.LongType()), T.StructField("first_rank", T.LongType()),
    T.StructField("end_rank", T.LongType()), T.StructField("first_sequence", T.LongType()),
    T.StructField("per_sequence", T.LongType()), T.StructField("first_offset", T.LongType())])


class WordIds(dict):
    """Token ids of a word with its leading space, packed as little-endian unsigned 32-bit numbers.

    A space before another character always starts a new piece, so a text's ids are
    those of its words one after another.
    """

    def __init__(self, ranks: bytes, special: dict[str, int]):
        super().__init__()
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=special)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in self.encoding.encode(text, allowed_special="all"))

    def of_text(self, text: str) -> bytes:
        # Only a space between two characters that are not white space may be cut at.
        words = re.split(r"(?<=\S) (?=\S)", text) if re.search(r"\s\s", text) else text.split(" ")
        if len(words) == 1 or "" in (words[0], words[-1]):
            return self.encode(text)
        return self[words[0]] + b"".join([self[" " + w] for w in words[1:]])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, documents, and attention cost (the sum of squared lengths)."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024

    def all(self) -> tuple[int, int, int]:
        return self.tokens, self.documents, self.attention


def place_lengths(counts: dict[int, int], limits: Limits) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of piece lengths; its size never depends on the number of pieces.

    Sequences with equal free capacity form one class.  The longest pieces go first, each
    to the class that leaves the smallest residual norm, with every free capacity
    as a share of its limit; a piece that fits nowhere opens a new sequence.  Rows are
    ``(length, first_rank, end_rank, first_sequence, per_sequence, first_offset)``: the pieces of
    that length with these ranks fill consecutive sequences, ``per_sequence`` to each.
    """
    caps = limits.all()
    classes: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
    rows, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, rank, left = (length, 1, length * length), 0, counts[length]
        if any(n > cap for n, cap in zip(need, caps)):
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        while left:
            fitting = [c for c in classes if all(n <= free for n, free in zip(need, c))]
            if fitting:
                free = min(fitting, key=lambda c: sum(((f - n) / cap) ** 2 for f, n, cap in zip(c, need, caps)))
                first, count = classes[free].pop()
                if not classes[free]:
                    del classes[free]
            else:
                free, first, count = caps, opened, None
            per = min(f // n for f, n in zip(free, need))
            full, rest = divmod(left, per)
            if count is None:
                count = full or 1
                opened += count
            if full:
                used, each = min(full, count), per
            else:
                used, each = 1, rest
            placed = used * each
            rows.append((length, rank, rank + placed, first, each, limits.tokens - free[0]))
            after = tuple(f - each * n for f, n in zip(free, need))
            if after[0]:
                classes.setdefault(after, []).append((first, used))
            if count > used:
                classes.setdefault(free, []).append((first + used, count - used))
            rank, left = rank + placed, left - placed
    return rows


def pack_documents(docs: DataFrame, ranks_path: str, special_tokens: dict[str, int], end_id: int,
                   limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """Tokenise every row and place its pieces in as few sequences as best-fit packing needs.

    Each document is its token ids and then ``end_id``.  Only documents longer than a sequence are
    cut, into full sequences and a shorter first piece.  Sequences are chosen on a histogram of piece
    lengths (at most ``limits.tokens`` entries); the pieces themselves stay distributed, are
    numbered within their length and find their place by that number.

    Returns one row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset`` and, unless
    ``with_ids`` is off, ``ids`` (packed unsigned 32-bit).  NULL and empty texts are a single ``end_id``;
    repeated rows are packed once each; an empty table gives no rows; other columns are ignored.
    """
    spark, capacity = docs.sparkSession, limits.tokens
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
              *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "_task", "_in_task"))]
    out = T.StructType(fields + [T.StructField("ids", T.BinaryType())] * with_ids)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = WordIds(ranks.value, special_tokens), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch["text"]):
                ids = words.of_text(text.as_py()) + end
                total = len(ids) // ID_BYTES
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[start * ID_BYTES:stop * ID_BYTES]
                    at.append(i)
                    rows.append((piece, start, stop - start, zlib.crc32(part), task, seen[stop - start], part)[:6 + with_ids])
                    seen[stop - start] += 1
            columns = list(zip(*rows)) or [()] * (6 + with_ids)
            types = [pa.int32(), *[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))], names=out.names)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stored = JobTables(spark, "packing").write(rows.mapInArrow(pieces, out), "pieces")
    per_task = stored.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(place_lengths(counts, limits), PLACES)
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = stored.join(offsets, ["length", "_task"]).withColumn("_rank", F.col("_before") + F.col("_in_task"))
    # A few rows per length, so every piece meets only its own length's places.
    places = F.broadcast(places.withColumnRenamed("length", "_length"))
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    step = F.col("_rank") - F.col("first_rank")
    return ranked.join(places, here).select(
        id_col, "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
        *["ids"] * with_ids)
