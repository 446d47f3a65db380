"""Toxicity scores that see through disguised spelling.

Disguised words ("1d10t", "l o s e r", "st*pid", "morooon") are taken for a noisy channel's output:
each observed character stands for a few letters or none, a gap between single characters may end a word or not,
and the most likely path through that lattice under a character language model of the corpus restores the words.
They are then scored by the evidence that their spellings and stems gave on labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import JobTables

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Letters that a sign may stand for in disguised spelling.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": LETTERS}
# Channel costs in nats.
SIGN_COST, DROPPED_SIGN_COST, DROPPED_DIGIT_COST, DROPPED_REPEAT_COST = 1.0, 0.5, 8.0, 0.2
# Single characters in a row, with punctuation around them.
SPACED = re.compile(r"(?<!\S)[^\w\s]*\S(?:\s+\S)+[^\w\s]*(?!\S)")
REPEATED = re.compile(r"(.)\1")
INNER_STARS = re.compile(r"\*[*\s]*")
PUNCTUATION = "\"'.,:;?#%&)[]{}<>-_/~^`“”«»…"  # stands for no letter
SIGNS = "".join(STANDS_FOR)
TELLING = re.compile("[^\\W_]|[" + re.escape(SIGNS.replace("*", "")) + "]")
STEMS = (4, 5, 6, 7)
CACHED_WORDS = 400_000
CHUNK = 1 << 20


def letter_classes() -> np.ndarray:
    """1 to 26 for each letter with or without accents, 0 for other characters, by code point up to U+024F."""
    base = (unicodedata.normalize("NFD", chr(c))[0].lower() for c in range(0x250))
    return np.array([LETTERS.find(b) + 1 for b in base], np.int64)


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of a letter or word end (0) after up to three letters of its word, from the counts over all texts.

    The array is 27 x 27 x 27 x 27; zeros before the first letter stand for the start of the word.
    """
    size = len(LETTERS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, total = letter_classes(), np.zeros(size ** 4, np.int64)

        def add(texts: list[str]) -> None:
            points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
            seen = np.where(points < len(classes), classes[np.minimum(points, len(classes) - 1)], 0)
            # A blank after a blank says nothing about words.
            seen = seen[np.concatenate(([True], (seen[1:] > 0) | (seen[:-1] > 0)))]
            one = seen[:-1]
            two = np.concatenate(([0], one))[:-1] * (one > 0)
            three = np.concatenate(([0], two))[:-1] * (two > 0)
            total[:] += np.bincount(((three * size + two) * size + one) * size + seen[1:], minlength=size ** 4)

        held, length = [], 0
        for batch in batches:
            for text in batch[0]:
                held.append(text.as_py())
                length += len(held[-1])
                if length >= CHUNK:
                    add(held)
                    held, length = [], 0
        add(held)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    found = (docs.select(F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(count, "at long, n long")
             .groupBy("at").agg(F.sum("n").alias("n")).collect())
    counts = np.full(size ** 4, 0.1)
    for row in found:
        counts[row["at"]] += row["n"]
    counts = counts.reshape(size, size, size, size)
    return np.log(counts / counts.sum(axis=3, keepdims=True))


def options(word: str) -> list[list[tuple[str, float]]]:
    """The lattice of an observed word: per character, the letters it may stand for and their costs."""
    lattice, before = [], ""
    for c in word:
        plain = unicodedata.normalize("NFD", c)[0]
        if c.isspace():
            lattice.append([("", 0.0), (" ", 0.0)])
            continue
        if plain in LETTERS:
            choices = [(c, 0.0)]
            if before == c:
                choices.append(("", DROPPED_REPEAT_COST))
        else:
            cost = DROPPED_DIGIT_COST if c.isalnum() else DROPPED_SIGN_COST
            choices = [(letter, SIGN_COST) for letter in STANDS_FOR.get(c, "")] + [("", cost)]
        lattice.append(choices)
        before = c
    return lattice


class Endings(list):
    """For each number of asterisks at a word's end: the least cost to finish it after its last three letters, and the
    letter that the first asterisk stands for then (0 if none).  Trying all their letters for every word would be slow."""

    def __init__(self, model: np.ndarray):
        super().__init__([(-model[..., 0], None)])
        self.model = model

    def reach(self, n: int) -> int:
        """Prepare for ``n`` asterisks; returns how many of them can matter.

        Once dropping one more is best after all letters, it is so for any further ones, as they only add a constant.
        """
        while len(self) <= n and (len(self) == 1 or self[-1][1].any()):
            rest = self[-1][0]
            costs = SIGN_COST - self.model + rest[None]
            costs[..., 0] = DROPPED_SIGN_COST + rest
            self.append((costs.min(axis=3), costs.argmin(axis=3)))
        return min(n, len(self) - 1)


class Stars:
    """A run of asterisks and blanks inside a word, decoded for all states at once.

    ``before`` has the cost and letters of each state ahead of the run, ``costs`` the least cost of each state after it.
    When an asterisk is best dropped in every state, so are those after it until a blank changes a state; long
    runs therefore cost little more than short ones.
    """

    def __init__(self, run: str, before: dict, model: np.ndarray):
        self.before, self.steps = before, []
        costs = np.full(model.shape[:3], np.inf)
        for state, (cost, _) in before.items():
            costs[state] = cost
        settled = False
        for c in run:
            if c != "*":
                ends = costs - model[..., 0]
                ends[0, 0, 0] = np.inf
                last = np.unravel_index(ends.argmin(), ends.shape)
                if ends[last] < costs[0, 0, 0]:
                    costs = costs.copy()
                    costs[0, 0, 0] = ends[last]
                    self.steps.append(tuple(map(int, last)))
                    settled = False
            elif not settled:
                longer = SIGN_COST - DROPPED_SIGN_COST + costs[..., None] - model
                longer[..., 0] = np.inf
                # The oldest letter leaves the state; 0 stands for a dropped asterisk.
                least = longer.min(axis=0)
                better = least < costs
                settled = not better.any()
                if not settled:
                    self.steps.append(np.where(better, longer.argmin(axis=0) + 1, 0).astype(np.uint8))
                    costs = np.where(better, least, costs)
        self.costs = costs

    def states(self) -> dict:
        """Cost and path of each state that can be reached; the letters of the run are looked up when they are needed."""
        return {state: (float(self.costs[state]), (self, state)) for state in map(tuple, np.argwhere(np.isfinite(self.costs)).tolist())}

    def letters(self, state: tuple) -> tuple[list[str], tuple | None]:
        """The letters, last one first, that led through the run to ``state``, and the path ahead of it."""
        found = []
        for step in reversed(self.steps):
            if isinstance(step, tuple):
                if state == (0, 0, 0):
                    found.append(" ")
                    state = step
            elif oldest := int(step[state]):
                found.append(LETTERS[state[2] - 1])
                state = (oldest - 1, *state[:2])
        return found, self.before[state][1]


def restore(word: str, model: np.ndarray, endings: Endings) -> str:
    """The likeliest spelling behind ``word`` (Viterbi over the last three letters).

    At a blank the word may go on or end; the result has blanks where it ends.
    """
    stars = len(word) - len(word.rstrip("*"))
    word = word[:len(word) - stars]
    number = lambda c: LETTERS.find(unicodedata.normalize("NFD", c)[0]) + 1
    start = (0, 0, 0)
    best = {start: (0.0, None)}  # cost and a linked list of the letters so far
    lattice = options(word)
    inner = {run.start(): run for run in INNER_STARS.finditer(word)}
    at = 0
    while at < len(word):
        run = inner.get(at)
        # One asterisk after few states is quicker letter by letter.
        if run and (len(run.group()) > 1 or len(best) > len(LETTERS)):
            best = Stars(run.group(), best, model).states()
            at = run.end()
            continue
        choices = lattice[at]
        at += 1
        after: dict = {}
        steps = [(letter, number(letter) if letter else 0, extra) for letter, extra in choices]
        for state, (cost, path) in best.items():
            costs = model[state]
            for letter, k, extra in steps:
                if not letter:
                    reached, total, longer = state, cost + extra, path
                elif state == start and not k:
                    continue  # no word to end
                else:
                    reached = (state[1], state[2], k) if k else start
                    total, longer = cost + extra - costs[k], (path, letter)
                if reached not in after or total < after[reached][0]:
                    after[reached] = (total, longer)
        best = after
    stars = endings.reach(stars)
    finish = endings[stars][0]
    state = min(best, key=lambda s: best[s][0] + finish[s])
    path = best[state][1]
    for n in range(stars, 0, -1):
        if k := int(endings[n][1][state]):
            state, path = (state[1], state[2], k), (path, LETTERS[k - 1])
    letters = []
    while path:
        ahead, letter = path
        if isinstance(ahead, Stars):
            found, ahead = ahead.letters(letter)
            letters += found
        else:
            letters.append(letter)
        path = ahead
    return "".join(reversed(letters))


class Words(dict):
    """The words that each white-space-delimited string or run of single characters may stand for, remembered."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model, self.endings = model, Endings(model)

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        observed = token.lower().strip(PUNCTUATION)
        # Signs at the edge may be letters or punctuation, and a doubled letter may be right: both readings count.
        plain = observed.strip(PUNCTUATION + SIGNS)
        found = {plain} if plain.isalpha() else set()
        if (not observed.isalpha() or REPEATED.search(observed)) and TELLING.search(observed):
            found.update(restore(observed, self.model, self.endings).split())
        self[token] = found = tuple(found)
        return found

    def of_text(self, text: str) -> set[str]:
        """The distinct restored words of a text, spaced-out words included."""
        tokens = set(text.split())
        found = {word for token in tokens for word in self[token]}
        for run in SPACED.finditer(text):
            found.update(self[run.group()])
        return found


def spellings(word: str) -> list[str]:
    """What a word gives evidence by: its whole spelling and its stems."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) > n)]


@dataclass
class ToxicityModel:
    """``letters``: the character model. ``evidence``: log-odds by spelling. A score is
    the logistic function of ``slope`` times a text's strongest evidence plus ``intercept``."""

    letters: np.ndarray
    evidence: dict[str, float]
    slope: float
    intercept: float

    def scorer(self):
        words, known = Words(self.letters), {}

        def strongest(word: str) -> float:
            value = known.get(word)
            if value is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                value = known[word] = max(self.evidence.get(s, 0.0) for s in spellings(word))
            return value

        def score(text: str) -> float:
            top = max(map(strongest, words.of_text(text)), default=0.0)
            return 1 / (1 + math.exp(-min(max(self.slope * top + self.intercept, -30), 30)))

        return score


def log_odds(toxic, clean):
    return np.maximum(np.log((toxic + 0.05) / (clean + 0.5)), 0.0)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a one-feature logistic regression (Newton's method)."""
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + ridge * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        weights = weights - np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, least_documents: int = 3) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)`` on ``docs(doc_id, text)``.

    The character model counts all of ``docs``.  The classifier uses at most ``max_labelled`` labelled
    documents, those with the smallest hash of their id, and spellings that occur in ``least_documents``
    toxic ones.  For calibration each document is judged on evidence from the others only.
    NULL labels and ids are ignored; without labels of both kinds every text scores the same.
    """
    letters = letter_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(letters)
    sample = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(shared.value)
        for batch in batches:
            found = [sorted({s for w in words.of_text(t) for s in spellings(w)}) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "spellings": found})

    # The sample's bound makes it small enough to broadcast.
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
            .select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInPandas(read, "toxic int, spellings array<string>"))
    tables = JobTables(docs.sparkSession, "toxicity")
    rows = tables.write(rows, "labelled")
    counts = (rows.select("toxic", F.explode("spellings").alias("s")).groupBy("s")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
              .where(F.col("toxic") >= least_documents).collect())
    seen = {r["s"]: (r["toxic"], r["clean"]) for r in counts}
    held = docs.sparkSession.sparkContext.broadcast(seen)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            top = []
            for label, found in zip(batch["toxic"], batch["spellings"]):
                pairs = np.array([held.value[s] for s in found if s in held.value], float).reshape(-1, 2)
                top.append(log_odds(pairs[:, 0] - label, pairs[:, 1] - (1 - label)).max(initial=0.0))
            yield pd.DataFrame({"toxic": batch["toxic"], "top": top})

    judged = rows.mapInPandas(judge, "toxic int, top double").toPandas()
    tables.drop("labelled")
    evidence = {s: float(log_odds(t, c)) for s, (t, c) in seen.items()}
    if judged["toxic"].nunique() < 2:
        return ToxicityModel(letters, {}, 0.0, -30.0 if judged["toxic"].sum() == 0 else 30.0)
    slope, intercept = fit_logistic(judged["top"].to_numpy(float), judged["toxic"].to_numpy(float))
    return ToxicityModel(letters, {s: e for s, e in evidence.items() if e > 0}, slope, intercept)


def toxicity_score(model: ToxicityModel, text: Column, spark) -> Column:
    """Toxicity of ``text`` from 0 to 1; NULL and empty texts score as texts without evidence."""
    shared = spark.sparkContext.broadcast(model)

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        judge = shared.value.scorer()
        for batch in texts:
            yield batch.map(judge).astype(float)

    # Marked as not deterministic so that a filter on the score does not compute it twice.
    return F.pandas_udf(scores, "double").asNondeterministic()(F.coalesce(text, F.lit("")))
