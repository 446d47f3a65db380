"""The backoff model against the same formulas in plain Python; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.llm import backoff_model

# Extra columns carry names that the operator uses itself.
SCHEMA = "doc_id long, text string, trains boolean, id string, block int, score int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "i", 1, 2) for r in rows], SCHEMA)


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + ["\n"]


class PlainModel:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for t in map(tokens, texts):
            self.words.update(t)
            self.pairs.update(zip(["\t", *t], t))
        self.n = self.words.total()
        self.lost, self.pair_lost = self.amounts(self.words), self.amounts(self.pairs)
        self.unknown = sum(self.lost[min(c, 5)] for c in self.words.values()) / self.n if self.n else 1.0
        self.after = Counter()
        for (h, _), c in self.pairs.items():
            self.after[h] += c

    @staticmethod
    def amounts(counts):
        n = Counter(counts.values())
        plain = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        raw = [0.0] + [r - (r + 1) * n[r + 1] / n[r] if n[r] else plain for r in range(1, 6)]
        return [0.0] + [x if 0 < x < 1 else plain for x in raw[1:]]

    def word(self, w):
        return (self.words[w] - self.lost[min(self.words[w], 5)]) / self.n if w in self.words else self.unknown

    def pair(self, h, w):
        if self.pairs[h, w]:
            return (self.pairs[h, w] - self.pair_lost[min(self.pairs[h, w], 5)]) / self.after[h]
        if not self.after[h]:
            return self.word(w)
        seen = [v for (g, v), c in self.pairs.items() if g == h and c]
        left = 1 - sum(self.pair(h, v) for v in seen)
        return left / (1 - sum(map(self.word, seen))) * self.word(w)


def test_scores_equal_the_formulas(spark, monkeypatch):
    monkeypatch.setattr(backoff_model, "BLOCK_TOKENS", 100)
    rng = random.Random(3)
    words = ["The", "the", "é", "É", "a b", *(f"w{i}" for i in range(30))]
    weights = [40 / (i + 1) for i in range(len(words))]
    rows = [(i, " \n".join(rng.choices(words, weights, k=rng.randint(1, 40))), i % 4 > 0) for i in range(60)]
    rows += [(60, None, True), (61, "", False), (62, " \t ", None), (63, "never seen before", False), (1, rows[1][1], True),
             (None, "the w1", False), (64, "the w2 " * 2000, True)]
    model = PlainModel([t for _, t, trains in rows if trains])
    # All words and the unknown one share a probability of one, whatever comes before.
    for history in ("the", "w9", "\t", "never"):
        assert sum(model.pair(history, w) for w in [*model.words, "never"]) == pytest.approx(1)
    expected = []
    for i, text, trains in rows:
        t = tokens(text)
        base = sum(math.log10((model.words[w] + 1) / (model.n + len(model.words) + 1)) for w in t)
        score = sum(math.log10(model.pair(h, w)) for h, w in zip(["\t", *t], t))
        expected.append((str(i), bool(trains), len(t), sum(w in model.words for w in t), model.n, round(base, 6), round(score, 6)))
    found = backoff_model.score_texts(frame(spark, rows).repartition(3), F.col("trains")).collect()
    assert sorted((str(r["doc_id"]), r["trains"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6),
                   round(r["score"], 6)) for r in found) == sorted(expected)


def test_tables_without_training_texts(spark):
    row = backoff_model.score_texts(frame(spark, [(1, "some text", False)]), F.col("trains")).first()
    assert (row["train_tokens"], row["n_known"], row["base_score"], row["score"]) == (0, 0, 0.0, 0.0)
    assert backoff_model.score_texts(frame(spark, [(1, "x", True)]).where("false"), F.col("trains")).count() == 0


def test_held_out_texts_are_more_probable_than_by_word_frequency(spark):
    rng = random.Random(1)
    follow = {w: rng.sample(range(50), 3) for w in range(50)}
    rows = []
    for i in range(80):
        chain = [rng.randrange(50)]
        while len(chain) < 60:
            chain.append(rng.choice(follow[chain[-1]]))
        rows.append((i, " ".join(f"w{w}" for w in chain), i % 5 > 0))
    for r in backoff_model.score_texts(frame(spark, rows), F.col("trains")).where("NOT trains").collect():
        assert r["score"] > r["base_score"] / 2
