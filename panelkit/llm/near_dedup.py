"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function gives every text its set of five-word shingles; the k smallest hashes are its sketch.
Documents that share retained values meet in inverted lists, where the sketch of their union estimates
their similarity.  What may be similar forms candidate clusters, and inside those the full shingle sets
decide.  Clusters are explored from linked texts to texts that are not linked yet, so that a large group
of copies costs about one comparison per text and never yields all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from panelkit.llm.components import connected_components
from panelkit.llm.skew import attach_groups
from panelkit.session import JobTables

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Only A to Z change; letters of other alphabets keep their case.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHINGLE = 5
LEAST_PERCENT = 75
SKETCH = 64
# Two texts at the threshold share at least this many retained values but for one case in over 10 million.
LEAST_SHARED = 24
# Similarity estimated from 64 values errs by 0.05 (one standard deviation) near the threshold.
LEAST_ESTIMATE = 0.5
FREQUENCY_SLOTS = 1 << 18
# Members of one inverted list or cluster that a task compares at a time.
TILE = 2048
CACHED_WORDS = 400_000


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def word_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    # split() is quicker and right unless the text holds other white space than blanks, tabs and line ends.
    text = text.translate(LOWER) if not text.isascii() else text.lower()
    words = WORDS.findall(text) if OTHER_SPACE.search(text) else text.split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit hashes of five-word shingles, from a text's word hashes; a shorter text is one shingle."""
    if not len(words):
        return words
    n = max(len(words) - SHINGLE + 1, 1)
    mixed = np.full(n, min(len(words), SHINGLE), np.uint64)
    for k in range(min(len(words), SHINGLE)):
        mixed = (mixed ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class Forest:
    """Union-find over the ids that one task sees."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)

    def links(self) -> pa.RecordBatch:
        pairs = [(x, r) for x in list(self.parent) if (r := self.root(x)) != x]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def explore(ids: list[int], forest: Forest, similar: Callable[[int, np.ndarray], np.ndarray]) -> None:
    """Join all members that a chain of ``similar`` pairs connects.

    Each member reached is compared with those not reached yet: every pair is judged unless both ends are already joined.
    """
    roots = np.array([forest.root(i) for i in ids])
    left = np.arange(len(ids))
    while len(left):
        ahead, left = [left[0]], left[1:]
        while ahead and len(left):
            at = ahead.pop()
            near = (roots[left] == roots[at])
            near[~near] = similar(at, left[~near])
            for other in left[near]:
                forest.join(ids[at], ids[other])
            ahead.extend(left[near])
            left = left[~near]


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of a sorted partition by their first three columns (list or cluster, tile row, tile column)."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:3] != key:
                if len(rows) > 1:
                    yield rows
                key, rows = row[:3], []
            rows.append(row[3:])
    if len(rows) > 1:
        yield rows


def tiles(rows: DataFrame, key: str, sizes: DataFrame, spread: str) -> DataFrame:
    """Deal the rows of each key to tasks; a key with over TILE rows in tiles of two blocks each.

    Every pair of rows meets in one tile, and no task holds more than two blocks of a key.
    """
    sizes = sizes.where(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / TILE).cast("int")
    mine = F.pmod(F.xxhash64(spread, F.lit(1)), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.join(sizes.select(key, blocks.alias("_blocks")), key)
            .withColumn("_mine", mine).withColumn("_other", other)
            .withColumn("_i", F.least("_mine", "_other")).withColumn("_j", F.greatest("_mine", "_other"))
            .select(key, "_i", "_j", *[c for c in rows.columns if c != key])
            .repartition(key, "_i", "_j").sortWithinPartitions(key, "_i", "_j"))


def sketches(texts: DataFrame) -> DataFrame:
    """``id, key, n_shingles, sketch`` of ``texts(id, text)``: equal keys mean equal words (a 128-bit hash), and
    the sketch is packed 64-bit numbers in ascending order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, sizes, packed = [], [], []
            for text in batch["text"]:
                words = word_hashes(text.as_py(), hashes)
                found = shingles(words)
                keys.append(xxh3_128_hexdigest(words.tobytes()))
                sizes.append(len(found))
                packed.append(found[:SKETCH].tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(keys), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())],
                                             names=["id", "key", "n_shingles", "sketch"])

    return texts.mapInArrow(read, "id long, key string, n_shingles long, sketch binary")


def slots(values: np.ndarray) -> np.ndarray:
    # Retained values are the smallest hashes, so their high bits are all alike.
    return ((values * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)).astype(np.int64)


def value_frequencies(rows: DataFrame) -> np.ndarray:
    """How often retained values occur, counted over all sketches in a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            values = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64)
            total += np.bincount(slots(values), minlength=FREQUENCY_SLOTS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    found = rows.select("sketch").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(FREQUENCY_SLOTS, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return table


def inverted_lists(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``value, id, sketch``: every text under its rarest retained values.

    Similar texts share many values, so leaving out as many less one of the most frequent ones still lets
    them meet, and passages that countless documents share do not bring those together.
    """
    frequencies = spark.sparkContext.broadcast(value_frequencies(rows))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, at = [np.zeros(0, np.uint64)], []
            for i, sketch in enumerate(batch["sketch"]):
                sketch = np.frombuffer(sketch.as_py(), np.uint64)
                n = len(sketch)
                # Below k values the sketch is the whole set, and its overlap is known exactly.
                shared = LEAST_SHARED if n == SKETCH else -(-n * 2 // 3)
                order = np.lexsort((sketch, frequencies.value[slots(sketch)]))
                values.append(sketch[order[:n - shared + 1]])
                at.extend([i] * len(values[-1]))
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)), batch["id"].take(at)], names=["value", "id"])

    return rows.where("n_shingles > 0").select("id", "sketch").mapInArrow(post, "value long, id long")


def candidates(tiled: DataFrame) -> DataFrame:
    """Links between texts of one inverted list whose similarity, estimated on the union's sketch, may suffice."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for rows in grouped(batches):
            ids = [r[0] for r in rows]
            if len({forest.root(i) for i in ids}) == 1:
                continue
            # Short sketches are padded with the largest number, which counts as no value.
            values = np.full((len(rows), SKETCH), np.iinfo(np.uint64).max, np.uint64)
            for i, r in enumerate(rows):
                own = np.frombuffer(r[1], np.uint64)
                values[i, :len(own)] = own
            sizes = (values != np.iinfo(np.uint64).max).sum(axis=1)

            def similar(at: int, others: np.ndarray) -> np.ndarray:
                mine = values[at, :sizes[at]]
                place = np.searchsorted(mine, values[others])
                shared = (mine[np.minimum(place, len(mine) - 1)] == values[others]) & (place < len(mine))
                # A shared value is in the union's sketch if fewer than k different values precede it.
                rank = np.arange(SKETCH) + place - (np.cumsum(shared, axis=1) - shared)
                union = np.minimum(sizes[at] + sizes[others] - shared.sum(axis=1), SKETCH)
                return (shared & (rank < SKETCH)).sum(axis=1) >= LEAST_ESTIMATE * union

            explore(ids, forest, similar)
        yield forest.links()

    return tiled.mapInArrow(compare, "a long, b long")


def verified(tiled: DataFrame) -> DataFrame:
    """Links between texts of one candidate cluster, by the Jaccard similarity of their full shingle sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, hashes = Forest(), WordHashes()
        for rows in grouped(batches):
            ids, sets = [], []
            for id_, key, text in rows:
                words = word_hashes(text, hashes)
                if xxh3_128_hexdigest(words.tobytes()) == key:  # else another text under a repeated id
                    ids.append(id_)
                    sets.append(shingles(words))
            if not ids:
                continue
            sizes = np.array([len(s) for s in sets])
            # All sets as one sorted list of (shingle, member) to count overlaps with many members at once.
            everything = np.concatenate(sets)
            member = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(everything, kind="stable")
            everything, member = everything[order], member[order]

            def similar(at: int, others: np.ndarray) -> np.ndarray:
                if len(others) <= 8:
                    overlap = np.array([len(np.intersect1d(sets[at], sets[o], assume_unique=True)) for o in others], np.int64)
                else:
                    first, last = (np.searchsorted(everything, sets[at], side) for side in ("left", "right"))
                    n = last - first
                    flat = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                    overlap = np.bincount(member[flat], minlength=len(sets))[others]
                return 100 * overlap >= LEAST_PERCENT * (sizes[at] + sizes[others] - overlap)

            explore(ids, forest, similar)
        yield forest.links()

    return tiled.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that chains of similar texts connect (Jaccard similarity of 0.75 or more on five-word shingles).

    Returns ``id, n_shingles, component_id, kept``, one row per input row: ``component_id`` is the smallest id of the
    group, and its document stays.  NULL, empty and blank texts have no shingles and stand alone.  Repeated ids count
    as one document per text; a row with a NULL id is kept and stands alone unless its words equal another row's.
    Texts with the same words are compared once, however many they are.  Other columns are ignored.
    """
    spark = docs.sparkSession
    tables = JobTables(spark, "near_dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketched = tables.write(sketches(texts), "sketches")
    # Copies have equal sketches, so the smallest row of a class is its first document's; rows without an id cannot be it.
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n_shingles", "sketch")))
    classes = (sketched.where("n_shingles > 0").groupBy("key")
               .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
               .select("key", "copies", "first.*"))
    classes = tables.write(classes, "classes")
    firsts = classes.where("id IS NOT NULL")
    lists = tables.write(inverted_lists(spark, firsts), "lists")
    sizes = lists.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = tables.write(sizes, "sizes")
    meeting = lists.join(sizes.select("value"), "value", "left_semi").join(firsts.select("id", "sketch"), "id")
    maybe = tables.write(candidates(tiles(meeting, "value", sizes, "id")), "candidates")
    tables.drop("lists", "sizes")
    clusters = connected_components(maybe, tables, "clusters")
    clusters = tables.write(clusters.union(clusters.select("root", "root").distinct()).toDF("id", "cluster"), "clustered")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    full = clusters.join(firsts.select("id", "key"), "id").join(texts, "id").select("cluster", "id", "key", "text")
    links = tables.write(verified(tiles(full, "cluster", sizes, "id")), "links")
    groups = connected_components(links, tables, "groups")

    found = (classes.select("key", "copies", "id").join(groups, "id", "left")
             .select("key", "copies", F.coalesce("root", "id").alias("component_id")))
    result = attach_groups(sketched.select("id", "key", "n_shingles"), tables.write(found, "found"), "key", "copies", "id")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))
