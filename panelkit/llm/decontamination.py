"""Finding benchmark items in training texts with a BM25 index and block-max WAND.

The benchmark is the indexed side and every passage of every training text is a query.  Scores are
shares of the most that an item can score, so one threshold suits short and long items.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
PASSAGE_WORDS = 64  # half of it is the step between passages
BLOCK_ITEMS = 16
THRESHOLD = 0.5
OVERLAP = 0.6
GRAM = 5
CACHED_WORDS = 400_000
# Items per index; a larger benchmark is searched index by index, so none outgrows a task's memory.
INDEX_ITEMS = 20_000
MATCHES = "array<struct<item:int,score:double,question_overlap:double,answer_overlap:double>>"


def plain(token: str) -> str:
    """A word without case and punctuation."""
    return token.lower() if token.isalpha() else "".join(c for c in token.lower() if c.isalnum())


def words_of(text: str | None) -> list[str]:
    return [w for w in map(plain, (text or "").split()) if w]


def grams(ids: list[int]) -> set[tuple[int, ...]]:
    return {tuple(ids[i:i + GRAM]) for i in range(max(len(ids) - GRAM + 1, 1))} if ids else set()


class WordNumbers(dict):
    """The number of each white-space-delimited string in the index: -1 if not indexed, -2 without letters or digits."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        word = plain(token)
        number = self[token] = self.known.get(word, -1) if word else -2
        return number


class ItemIndex:
    """An inverted index of items, each cut into segments no longer than half a passage.

    ``postings[w]`` lists (segment, impact) in segment order, ``block_max[w]`` the largest impact per
    block of segments.  ``spare`` marks words so common that all of them together cannot reach half the
    threshold for any segment: a passage needs others too, and only those are looked up first.
    """

    def __init__(self, items: list[tuple[str | None, str | None]]):
        split = [(words_of(q), words_of(a)) for q, a in items]
        self.known: dict[str, int] = {}
        number = lambda words: [self.known.setdefault(w, len(self.known)) for w in words]
        self.items = [tuple(map(number, pair)) for pair in split]
        self.grams = [tuple(map(grams, pair)) for pair in self.items]
        segments, self.item_of = [], []
        for i, (question, answer) in enumerate(self.items):
            ids = question + answer
            n = math.ceil(len(ids) / PASSAGE_WORDS)
            for k in range(n):
                segments.append(Counter(ids[k * len(ids) // n:(k + 1) * len(ids) // n]))
                self.item_of.append(i)
        lengths = [sum(s.values()) for s in segments]
        mean = sum(lengths) / max(len(lengths), 1)
        df = Counter(w for s in segments for w in s)
        idf = {w: math.log(1 + (len(segments) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
        self.postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for s, (counts, length) in enumerate(zip(segments, lengths)):
            impacts = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for w, n in counts.items()}
            most = sum(impacts.values())
            for w, impact in impacts.items():
                self.postings[w].append((s, impact / most))
        self.block_max = {w: self.largest(p) for w, p in self.postings.items()}
        common = np.zeros(len(segments))
        self.spare = np.zeros(len(self.known) + 2, bool)
        self.spare[-2:] = True  # words that are not indexed
        for w, _ in df.most_common():
            at, impact = map(np.array, zip(*self.postings[w]))
            if (common[at] + impact).max() <= THRESHOLD / 2:
                common[at] += impact
                self.spare[w] = True
        blocks = -(-len(segments) // BLOCK_ITEMS)
        self.common = np.array([common[b * BLOCK_ITEMS:(b + 1) * BLOCK_ITEMS].max() for b in range(blocks)])
        # The other words' block maxima as flat arrays: those of word w lie from first[w] to first[w + 1].
        rows = [() if self.spare[w] else tuple(self.block_max[w].items()) for w in range(len(self.known))]
        self.first = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)
        self.flat_block = np.array([b for r in rows for b, _ in r], np.int64)
        self.flat_max = np.array([m for r in rows for _, m in r], float)

    @staticmethod
    def largest(postings: list[tuple[int, float]]) -> dict[int, float]:
        found: dict[int, float] = {}
        for s, impact in postings:
            found[s // BLOCK_ITEMS] = max(found.get(s // BLOCK_ITEMS, 0.0), impact)
        return found

    def promising(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """(passage, block) pairs whose block maxima add up to the threshold."""
        at = np.flatnonzero(~self.spare[ids])
        if not len(at):
            return []
        words, step = ids[at], PASSAGE_WORDS // 2
        # A word counts once in each half passage.
        half, words = np.unique(np.stack([at // step, words]), axis=1)
        n = self.first[words + 1] - self.first[words]
        flat = np.repeat(self.first[words] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        half, block, most = np.repeat(half, n), self.flat_block[flat], self.flat_max[flat]
        blocks = len(self.common)
        # Half h belongs to the passages h - 1 and h.
        keys = np.concatenate([half * blocks + block, (half + 1) * blocks + block])
        found, where = np.unique(keys, return_inverse=True)
        bound = np.bincount(where, np.concatenate([most, most])) + self.common[found % blocks]
        return [(int(k // blocks) - 1, int(k % blocks)) for k in found[bound >= THRESHOLD]]

    def search(self, query: set[int], block: int) -> list[tuple[int, float]]:
        """WAND inside one block: all segments that score at least the threshold for the words of a passage."""
        lo, hi = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
        lists = [[[p for p in self.postings[w] if lo <= p[0] < hi], 0, self.block_max[w][block]]
                 for w in query if block in self.block_max.get(w, ())]
        found = []
        while lists:
            lists.sort(key=lambda x: x[0][x[1]][0])
            bound = 0.0
            for postings, at, most in lists:
                bound += most
                if bound >= THRESHOLD:
                    pivot = postings[at][0]
                    break
            else:
                break
            if lists[0][0][lists[0][1]][0] == pivot:
                score = 0.0
                for entry in lists:
                    if entry[0][entry[1]][0] == pivot:
                        score += entry[0][entry[1]][1]
                        entry[1] += 1
                if score >= THRESHOLD:
                    found.append((pivot, score))
            else:
                for entry in lists:
                    while entry[1] < len(entry[0]) and entry[0][entry[1]][0] < pivot:
                        entry[1] += 1
            lists = [x for x in lists if x[1] < len(x[0])]
        return found

    def matches(self, ids: np.ndarray) -> list[tuple[int, float, float, float]]:
        """The items whose question and answer a text contains, with the best passage's score."""
        step, best, near = PASSAGE_WORDS // 2, {}, defaultdict(set)
        for passage, block in self.promising(ids):
            start = max(passage * step, 0)
            for segment, score in self.search(set(ids[start:(passage + 2) * step].tolist()) - {-1}, block):
                item = self.item_of[segment]
                best[item] = max(best.get(item, 0.0), score)
                near[item].add(start)
        found = []
        for item, score in sorted(best.items()):
            question, answer = self.grams[item]
            reach = PASSAGE_WORDS + sum(map(len, self.items[item]))
            here: set = set()
            sizes = {len(g) for part in (question, answer) for g in part}
            for start in near[item]:
                region = ids[max(start - reach, 0):start + reach + PASSAGE_WORDS].tolist()
                for n in sizes:
                    here.update(zip(*(region[k:] for k in range(n))))
            shares = [len(part & here) / len(part) if part else 1.0 for part in (question, answer)]
            if min(shares) >= OVERLAP:
                found.append((item, min(score, 1.0), *shares))
        return found


def match_items(text: Column, items: list[tuple[str | None, str | None]], spark) -> Column:
    """Column of the ``items`` (question, answer) found in ``text``, by position in the list."""
    index = spark.sparkContext.broadcast(ItemIndex(items))

    def match(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        numbers = WordNumbers(index.value.known)

        def one(text: str) -> list[dict]:
            ids = np.fromiter(map(numbers.__getitem__, text.split()), np.int64)
            found = index.value.matches(ids[ids != -2])
            return [dict(zip(("item", "score", "question_overlap", "answer_overlap"), m)) for m in found]

        for batch in texts:
            yield batch.map(one)

    # Marked as not deterministic so that a filter on the matches does not compute them twice.
    return F.pandas_udf(match, MATCHES).asNondeterministic()(F.coalesce(text, F.lit("")))


def indexes(benchmark: DataFrame) -> Iterator[tuple[list, list[tuple[str | None, str | None]]]]:
    """The benchmark in parts small enough for one index each: ids and (question, answer) pairs.

    ``benchmark`` has ``item_id`` and either ``question`` and ``answer`` or one ``text``, which has no separate answer.  Items without words are left out.
    """
    parts = ["question", "answer"] if {"question", "answer"} <= set(benchmark.columns) else ["text"]
    ids, items = [], []
    for row in benchmark.select("item_id", *parts).toLocalIterator():
        pair = (row["question"], row["answer"]) if len(parts) == 2 else (row["text"], None)
        if any(map(words_of, pair)):
            ids.append(row["item_id"])
            items.append(pair)
        if len(items) == INDEX_ITEMS:
            yield ids, items
            ids, items = [], []
    if items:
        yield ids, items


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every benchmark item found in every document: ``id, item_id, score, question_overlap, answer_overlap``.

    All passages of all texts are searched.  ``score`` is the best passage's BM25 score as a share of the item's own;
    the overlaps are the shares of the question's and the answer's five-word sequences found near it; an item
    given as one text is all question, and its answer's share is 1.  NULL and empty
    texts and items match nothing; repeated rows are reported once each; other columns are ignored.
    """
    spark, found = docs.sparkSession, None
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    for ids, items in indexes(benchmark):
        names = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], f"item int, item_id {item_type}")
        rows = docs.select(F.col(id_col), match_items(F.col(text_col), items, spark).alias("m"))
        rows = rows.select(id_col, F.inline("m")).join(F.broadcast(names), "item").select(
            id_col, "item_id", "score", "question_overlap", "answer_overlap")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = docs.where("false").select(F.col(id_col), F.lit(None).cast(item_type).alias("item_id"),
                                           *(F.lit(None).cast("double").alias(c) for c in ("score", "question_overlap", "answer_overlap")))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    for _, items in indexes(benchmark):
        docs = docs.where(F.size(match_items(F.col(text_col), items, docs.sparkSession)) == 0)
    return docs
