"""Compressing vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Components are whole numbers, so a dimension has few different ones.  Vectors are kept in blocks that store, for each
dimension, a dictionary of its values and every vector's place in it.  The squared differences of the dictionary's
values to all entries are then tabulated once, and the distances of a part are gathers from those tables and additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.skew import attach_groups
from panelkit.session import JobTables

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger components could give squared distances beyond 64 bits.
LARGEST = 1 << 16
# Places in a dictionary of one block's values fit 16 bits.
BLOCK_ROWS = 1 << 16


def usable(vector: Column, parts: int) -> Column:
    """Whether a vector can be cut into ``parts`` and all its components are numbers of less than LARGEST."""
    # NaN compares as larger than every number.
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & (F.size(vector) % parts == 0) & good, F.lit(False))


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """Rows of floor(SCALE * x); scaling by a power of two is exact."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(vectors), -1)


@dataclass
class Block:
    """Vectors by dimension: ``values[d]`` are the different numbers of dimension d, ``places[d]`` each vector's own."""

    values: list[np.ndarray]
    places: list[np.ndarray]

    @classmethod
    def of(cls, numbers: np.ndarray) -> Block:
        pairs = [np.unique(column, return_inverse=True) for column in numbers.T]
        return cls([v for v, _ in pairs], [p.ravel() for _, p in pairs])

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry, per part and vector; the lower index wins ties."""
        parts, _, width = codebooks.shape
        codes, errors = [], []
        for part in range(parts):
            total = 0
            for k in range(width):
                d = part * width + k
                table = (self.values[d][:, None] - codebooks[part, :, k]) ** 2
                total = total + table[self.places[d]]
            codes.append(total.argmin(axis=1))
            errors.append(total.min(axis=1))
        return np.array(codes), np.array(errors)


def dictionary_blocks(rows: DataFrame) -> DataFrame:
    """``values, places`` of ``rows(vector)`` in blocks; a place takes two bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed() -> pa.RecordBatch:
            block = Block.of(np.concatenate(held))
            places = np.array(block.places).astype(np.uint16).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([block.values], pa.list_(pa.list_(pa.int64()))), pa.array([places])],
                                              names=["values", "places"])

        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                numbers = whole_numbers(batch["vector"].slice(at, BLOCK_ROWS))
                if n + len(numbers) > BLOCK_ROWS:
                    yield packed()
                    held, n = [], 0
                held.append(numbers)
                n += len(numbers)
        if n:
            yield packed()

    return rows.select("vector").mapInArrow(pack, "values array<array<long>>, places binary")


def moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry in use becomes the mean of its parts, rounded down.

    Each task adds up its blocks, so a few numbers per task and entry are all that is exchanged.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for values, places in zip(batch["values"], batch["places"]):
                values = [v.values.to_numpy() for v in values]
                block = Block(values, np.frombuffer(places.as_py(), np.uint16).reshape(len(values), -1))
                for part, codes in enumerate(block.nearest(codebooks)[0]):
                    counts[part] += np.bincount(codes, minlength=entries)
                    for k in range(width):
                        d = part * width + k
                        # Sums of one block stay far below 2^53, so floating-point addition is exact.
                        own = np.bincount(codes, block.values[d][block.places[d]], minlength=entries)
                        sums[part, :, k] += own.astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "sums"])

    found = blocks.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    # One row per component of the codebooks, however many vectors there are.
    totals = (found.select("part", "entry", "n", F.posexplode("sums").alias("k", "sum"))
              .groupBy("part", "entry", "k").agg(exact("n").alias("n"), exact("sum").alias("sum")).collect())
    result = codebooks.copy()
    for r in totals:
        result[r["part"], r["entry"], r["k"]] = int(r["sum"]) // int(r["n"])
    return result


def codebook_digest(codebooks: np.ndarray) -> str:
    """Lowercase hexadecimal SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def fit(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks ``[part, entry, position]`` for ``rows(id, vector)``, which start from the smallest ids' vectors."""
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    if not len(first):
        return None
    numbers = whole_numbers(first["vector"].combine_chunks())
    codebooks = numbers.reshape(len(numbers), parts, -1).transpose(1, 0, 2)
    tables = JobTables(rows.sparkSession, "vector_codes")
    blocks = tables.write(dictionary_blocks(rows), "blocks")
    for _ in range(rounds):
        codebooks = moved(blocks, codebooks)
    tables.drop("blocks")
    return codebooks


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
           id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Learn codebooks from all vectors and replace every vector by one index per part.

    Returns ``id, code, error, label_error, codebooks_sha256``, one row per usable vector: ``code`` has two hexadecimal
    digits per part, ``error`` is the squared distance to what the code stands for, on components scaled by SCALE and
    rounded down, and ``label_error`` is its sum over all vectors of the same label (NULL is a label of its own).

    Dropped are vectors that are NULL or empty, hold NULL, NaN or a component of LARGEST or more, can't be cut into equal
    parts, or differ in length from the first one left in order of id.  Fewer vectors than ``entries`` give smaller codebooks.
    Repeated rows each get their result.  NULL ids come last.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.concat(F.lit("="), F.col(label_col).cast("string")).alias("label"))
    rows = rows.withColumn("label", F.coalesce("label", F.lit("")))
    rows = rows.where(usable(F.col("vector"), parts))
    first = rows.select(F.size("vector"), "id").orderBy(F.col("id").asc_nulls_last(), "vector").first()
    rows = rows.where(F.size("vector") == (first[0] if first else 0))
    codebooks = fit(rows, parts, entries, rounds)
    id_type = vectors.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("label", T.StringType()),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, errors = Block.of(whole_numbers(batch["vector"])).nearest(codebooks)
                written = [c.tobytes().hex() for c in codes.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(written), pa.array(errors.sum(axis=0))],
                                                 names=["id", "label", "code", "error"])

    tables = JobTables(spark, "vector_labels")
    coded = tables.write(rows.select("id", "label", "vector").mapInArrow(assign, schema), "coded")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    digest = codebook_digest(codebooks) if first else None
    return attach_groups(coded, tables.write(labels, "labels"), "label", "n", "id").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256"))
