"""Scoring texts with a backoff model of word pairs (Katz) that the same corpus trains.

A word that was seen after the word before it gets that pair's discounted share; what the discounts leave over goes to all
other words, in proportion to their own frequency, and what is left there to unknown words.  The weight of the leftover is
worked out per history, so the probabilities of all words after any word add up to one.

The corpus is encoded once, in blocks of documents.  Every block asks for the counts of its different words and pairs, which
are dealt to partitions by their hash: a frequent pair is one number per block, so none is too large for a task.  For each
pair one of the blocks that hold it, its keeper, adds it to its history's leftover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
import zstandard

from panelkit.llm.near_dedup import WordHashes, word_hashes
from panelkit.session import JobTables

# Words are known by numbers of this many bits.  Those of pairs end in four zeros: of 100 billion pairs, about one in 100,000
# then shares its number with another.
KEY_BITS = 56
PAIR_BITS = np.uint64((1 << KEY_BITS) - 16)
CUT = np.uint64(64 - KEY_BITS)
# White space never occurs in words, so its number stands for the end of a text; the largest number stands for the start.
END = np.uint64(xxh3_64_intdigest(b"\n"))
START = np.uint64((1 << KEY_BITS) - 1)
# Counts up to this are discounted by Good and Turing's estimate.
RELIABLE = 5
BLOCK_TOKENS = 1_000_000
WORDS, PAIRS = 1, 2


def mix(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    h = (history * np.uint64(0x9E3779B97F4A7C15)) ^ word
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return ((h ^ (h >> np.uint64(31))) >> CUT) & PAIR_BITS


def width(type_: type) -> int:
    return 1 if type_ is np.float64 else np.dtype(type_).itemsize


def packed(numbers: np.ndarray, type_: type) -> bytes:
    """Numbers as one compressed cell.  Of whole numbers all first bytes come first, then all second ones, as most high bytes are alike."""
    size = width(type_)
    return zstandard.compress(numbers.astype(type_).view(np.uint8).reshape(-1, size).T.tobytes(), 1)


def unpacked(cell: bytes, type_: type) -> np.ndarray:
    size = width(type_)
    return np.frombuffer(np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(size, -1).T.tobytes(), type_)


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the differences between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)), np.uint64)


def unpacked_keys(cell: bytes) -> np.ndarray:
    return np.cumsum(unpacked(cell, np.uint64), dtype=np.uint64)


def record(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def encoded(docs: DataFrame) -> DataFrame:
    """``docs(id, trains, text)`` in blocks: each block's documents, its different words and its tokens as places among them."""
    schema = pa.schema({"block": pa.int64(), "ids": pa.list_(pa.int64()), "trains": pa.list_(pa.bool_()),
                        "lengths": pa.binary(), "words": pa.binary(), "tokens": pa.binary()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 33
        ids, trains, tokens, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            words, places = np.unique(np.concatenate(tokens), return_inverse=True)
            lengths = np.array([len(t) for t in tokens])
            return record(schema, [(number, ids, trains, packed(lengths, np.int64), packed_keys(words), packed(places.ravel(), np.int32))])

        for batch in batches:
            for id_, train, text in zip(*batch.columns):
                ids.append(id_.as_py())
                trains.append(train.as_py())
                tokens.append(np.append(word_hashes(text.as_py(), hashes), END) >> CUT)
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    number += 1
                    ids, trains, tokens, size = [], [], [], 0
        if ids:
            yield block()

    return docs.select("id", "trains", "text").mapInArrow(
        encode, "block long, ids array<long>, trains array<boolean>, lengths binary, words binary, tokens binary")


class Grams:
    """A block's tokens with the word before each, and its different words and pairs in ascending order of their keys."""

    def __init__(self, trains: list[bool], lengths: bytes, words: bytes, tokens: bytes):
        lengths, words = unpacked(lengths, np.int64), unpacked_keys(words)
        self.lengths, self.words = lengths, np.append(words, START)
        self.tokens = unpacked(tokens, np.int32).astype(np.int64)
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        self.before = np.concatenate(([len(words)], self.tokens[:-1]))
        self.before[np.cumsum(lengths)[:-1]] = len(words)
        pairs, place = np.unique(self.before * len(self.words) + self.tokens, return_inverse=True)
        history, word = pairs // len(self.words), pairs % len(self.words)
        keys = mix(self.words[history], self.words[word])
        order = np.argsort(keys, kind="stable")
        self.history, self.word = history[order], word[order]
        self.pair = np.argsort(order)[place.ravel()]
        training = np.array(trains)[self.doc]
        self.keys = {WORDS: words, PAIRS: keys[order]}
        self.counts = {WORDS: np.bincount(self.tokens[training], minlength=len(words)),
                       PAIRS: np.bincount(self.pair[training], minlength=len(pairs))}


def dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Where each partition's keys lie among ascending ``keys``, for partitions that have any."""
    part = ((keys >> np.uint64(KEY_BITS - 32)) * np.uint64(parts)) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1))
    return ((k, slice(edges[k], edges[k + 1])) for k in np.flatnonzero(np.diff(edges)).tolist())


def requests(blocks: DataFrame, parts: int) -> DataFrame:
    """``part, kind, block, keys, counts``: each block's words and pairs with their counts in its training documents."""
    schema = pa.schema({"part": pa.int32(), "kind": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "counts": pa.binary()})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                grams = Grams(*columns)
                yield record(schema, [
                    (part, kind, number, packed_keys(keys[at]), packed(grams.counts[kind][at], np.int32))
                    for kind, keys in grams.keys.items() for part, at in dealt(keys, parts)])

    return blocks.select("block", "trains", "lengths", "words", "tokens").mapInArrow(
        ask, "part int, kind int, block long, keys binary, counts binary")


def grouped(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple]]:
    """The rows of a sorted partition, one list per value of the first ``width`` columns."""
    rows = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and rows[0][:width] != row[:width]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def totals(asked: DataFrame) -> DataFrame:
    """``part, kind, block, counts, keeps, seen``: every request answered, in its order.

    ``counts`` are those in all training documents.  ``keeps`` marks the keys of which this block is the keeper, and
    ``seen[r]`` says how many of those occur r times; those over RELIABLE + 1 share the last place, and place 0 holds their sum.
    """

    schema = pa.schema({"part": pa.int32(), "kind": pa.int32(), "block": pa.int64(), "counts": pa.binary(), "keeps": pa.binary(),
                        "seen": pa.list_(pa.int64())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, 2):
            keys = [unpacked_keys(r[3]) for r in rows]
            _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            place = place.ravel()
            counts = np.bincount(place, np.concatenate([unpacked(r[4], np.int32) for r in rows])).astype(np.int64)[place]
            keeps = np.zeros(len(place), bool)
            keeps[first] = True
            keeps &= counts > 0
            ends, out = np.cumsum([len(k) for k in keys])[:-1], []
            for (part, kind, block, *_), count, keep in zip(rows, np.split(counts, ends), np.split(keeps, ends)):
                seen = np.bincount(np.minimum(count[keep], RELIABLE + 2), minlength=RELIABLE + 3)
                seen[0] = count[keep].sum()
                out.append((part, kind, block, packed(count, np.int64), packed(keep, bool), seen))
            yield record(schema, out)

    dealt_out = asked.repartition("part", "kind").sortWithinPartitions("part", "kind", "block")
    return dealt_out.mapInArrow(answer, "part int, kind int, block long, counts binary, keeps binary, seen array<long>")


def discounts(seen: list[int]) -> np.ndarray:
    """How much of each count r is set aside for what was not seen; counts over RELIABLE lose as much as RELIABLE does.

    Good and Turing expect (r + 1) * n[r + 1] / n[r] where r was counted.  Where the corpus gives no such estimate between
    r - 1 and r, one amount between 0 and 1 serves, so that something is always left over.
    """
    once, twice = seen[1], seen[2]
    plain = once / (once + 2 * twice) if once and twice else 0.5
    lost = [0.0]
    for r in range(1, RELIABLE + 1):
        amount = r - (r + 1) * seen[r + 1] / seen[r] if seen[r] else plain
        lost.append(amount if 0 < amount < 1 else plain)
    return np.array(lost)


def reserved(counts: np.ndarray, lost: np.ndarray) -> np.ndarray:
    return lost[np.minimum(counts, RELIABLE)]


class Frequencies:
    """Word frequencies of the training documents and the amounts taken off counts of words and pairs."""

    def __init__(self, seen: dict[int, list[int]]):
        nothing = [0] * (RELIABLE + 3)
        words, pairs = seen.get(WORDS, nothing), seen.get(PAIRS, nothing)
        self.tokens, self.types = words[0], sum(words[1:])
        self.lost = {WORDS: discounts(words), PAIRS: discounts(pairs)}
        left = sum(n * self.lost[WORDS][min(r, RELIABLE)] for r, n in enumerate(words) if r)
        # Without training documents every word is unknown.
        self.unknown = left / self.tokens if self.tokens else 1.0

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their count, whatever comes before; a count of 0 is any unknown word."""
        return np.where(counts > 0, (counts - reserved(counts, self.lost[WORDS])) / max(self.tokens, 1), self.unknown)

    def plain_score(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-one estimate."""
        return np.log10((counts + 1) / (self.tokens + self.types + 1))


def judged(blocks: DataFrame, answers: DataFrame, model: Frequencies, parts: int) -> DataFrame:
    """Every document's score without the weights of histories, and what is needed for those.

    Rows without ``part`` list a block's documents.  The others hold, for one partition of histories, what the pairs kept
    here leave over and take away (``left``, ``taken``), and the histories whose weight a document needs (``asked``, ``docs``).
    """
    answer = F.collect_list(F.struct("kind", "part", "counts", "keeps"))
    joined = blocks.join(answers.groupBy("block").agg(answer.alias("answers")), "block")
    listed = {"ids": pa.int64(), "trains": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
    schema = pa.schema({"block": pa.int64(), "part": pa.int32()} | {k: pa.list_(t) for k, t in listed.items()}
                       | dict.fromkeys(("histories", "left", "taken", "asked", "docs"), pa.binary()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, ids, answers, *columns in zip(*(c.to_pylist() for c in batch.columns)):
                g = Grams(*columns)
                found = {(a["kind"], a["part"]): a for a in answers}
                counts = {k: np.zeros(len(keys), np.int64) for k, keys in g.keys.items()}
                keeps = np.zeros(len(g.history), bool)
                for kind, keys in g.keys.items():
                    for part, at in dealt(keys, parts):
                        counts[kind][at] = unpacked(found[kind, part]["counts"], np.int64)
                        if kind == PAIRS:
                            keeps[at] = unpacked(found[kind, part]["keeps"], bool)
                end = int(np.searchsorted(g.keys[WORDS], END >> CUT))
                # A history counts as often as something follows it; every document has a start and an end.
                followed = np.append(counts[WORDS], counts[WORDS][end])
                followed[end] = 0
                pairs, share = counts[PAIRS], model.share(counts[WORDS])
                lost = reserved(pairs, model.lost[PAIRS])
                with np.errstate(divide="ignore", invalid="ignore"):
                    logs = np.log10(np.where(pairs > 0, (pairs - lost) / followed[g.history], share[g.word]))
                per_doc = lambda x: np.bincount(g.doc, x[g.tokens], minlength=len(ids))
                rows = [(number, None, ids, columns[0], g.lengths, per_doc(counts[WORDS] > 0).astype(np.int64), per_doc(model.plain_score(counts[WORDS])),
                         np.bincount(g.doc, logs[g.pair], minlength=len(ids)), *[None] * 5)]
                # Leftovers per history of the pairs kept here, and the histories of pairs that were not seen.
                history, size = g.history[keeps], len(g.words)
                left = np.bincount(history, lost[keeps] / followed[history], minlength=size)
                taken = np.bincount(history, share[g.word[keeps]], minlength=size)
                unseen = np.flatnonzero((pairs[g.pair] == 0) & (followed[g.before] > 0))
                unseen = unseen[np.argsort(g.before[unseen], kind="stable")]
                kept = np.flatnonzero(left)
                wanted = dict(dealt(g.words[g.before[unseen]], parts))
                given = dict(dealt(g.words[kept], parts))
                for part in given.keys() | wanted.keys():
                    mine, ask = kept[given.get(part, slice(0))], unseen[wanted.get(part, slice(0))]
                    rows.append((number, part, *[None] * 6, packed_keys(g.words[mine]), packed(left[mine], np.float64),
                                 packed(taken[mine], np.float64), packed_keys(g.words[g.before[ask]]), packed(g.doc[ask], np.int32)))
                yield record(schema, rows)

    return joined.select("block", "ids", "answers", "trains", "lengths", "words", "tokens").mapInArrow(
        judge, "block long, part int, ids array<long>, trains array<boolean>, n_tokens array<long>, n_known array<long>, base array<double>, "
               "score array<double>, histories binary, left binary, taken binary, asked binary, docs binary")


def history_weights(rows: DataFrame) -> DataFrame:
    """``block, doc, weight``: the sum of the log10 weights that each document needs."""
    schema = pa.schema({"block": pa.int64(), "docs": pa.binary(), "sums": pa.binary()})

    def add_up(docs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(docs, return_inverse=True)
        return found, np.bincount(at.ravel(), weights, minlength=len(found))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, 1):
            histories, place = np.unique(np.concatenate([unpacked_keys(r[2]) for r in group]), return_inverse=True)
            total = lambda k: np.bincount(place.ravel(), np.concatenate([unpacked(r[k], np.float64) for r in group]), minlength=len(histories))
            weights, out = np.log10(total(3) / (1 - total(4))), []
            for _, block, _, _, _, asked, docs in group:
                docs, sums = add_up(unpacked(docs, np.int32), weights[np.searchsorted(histories, unpacked_keys(asked))])
                if len(docs):
                    out.append((block, packed(docs, np.int32), packed(sums, np.float64)))
            if out:
                yield record(schema, out)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, 1):
            docs, sums = add_up(*(np.concatenate([unpacked(r[k], t) for r in group]) for k, t in ((1, np.int32), (2, np.float64))))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), group[0][0])), pa.array(docs), pa.array(sums)], names=["block", "doc", "weight"])

    dealt_out = rows.select("part", "block", "histories", "left", "taken", "asked", "docs").repartition("part").sortWithinPartitions("part", "block")
    by_block = dealt_out.mapInArrow(weigh, "block long, docs binary, sums binary").repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(collect, "block long, doc int, weight double")


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a backoff model of the texts where ``trains`` holds.

    Words are what white space separates, A to Z in lower case; every text ends with one more token.  Returns ``id, trains,
    n_tokens, n_known, train_tokens, base_score, score``, one row per input row: ``n_known`` tokens occur in training texts,
    which have ``train_tokens`` tokens in all, and ``base_score`` is the log10 probability under add-one word frequencies.  Both
    scores count all unknown words as one.  NULL and empty texts are just their end; a NULL ``trains`` is false, repeated rows
    count each, and without training texts every word is unknown with probability one.  Other columns are ignored.

    The work is dealt to as many partitions as ``spark.sql.shuffle.partitions`` says.
    """
    spark = docs.sparkSession
    parts, tables = int(spark.conf.get("spark.sql.shuffle.partitions")), JobTables(spark, "backoff_model")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(trains, F.lit(False)).alias("trains"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = tables.write(encoded(texts), "blocks")
    answers = tables.write(totals(requests(blocks, parts)), "counts")
    seen = answers.select("kind", F.posexplode("seen").alias("r", "n")).groupBy("kind", "r").agg(F.sum("n").alias("n")).collect()
    found = {kind: [0] * (RELIABLE + 3) for kind in (WORDS, PAIRS)}
    for r in seen:
        found[r["kind"]][r["r"]] = r["n"]
    model = Frequencies(found)
    rows = tables.write(judged(blocks, answers, model, parts), "judged")
    tables.drop("blocks", "counts")
    weights = history_weights(rows.where("part IS NOT NULL"))
    listed = rows.where("part IS NULL").select("block", F.posexplode(
        F.arrays_zip("ids", "trains", "n_tokens", "n_known", "base", "score")).alias("doc", "d"))
    return listed.join(weights, ["block", "doc"], "left").select(
        F.col("d.ids").alias(id_col), F.col("d.trains").alias("trains"), F.col("d.n_tokens").alias("n_tokens"), F.col("d.n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("d.base").alias("base_score"),
        (F.col("d.score") + F.coalesce("weight", F.lit(0.0))).alias("score"))
