"""The decoder of disguised words against every path through its lattice."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pytest

from panelkit.llm import toxicity


@pytest.fixture(scope="module")
def model():
    counts = np.random.default_rng(1).gamma(0.05, 1000, (27,) * 4) + 0.1
    return np.log(counts / counts.sum(axis=3, keepdims=True))


def likeliest(word, model):
    """Try all paths; a blank ends a word, which must have letters."""
    best = (math.inf, "")
    for path in itertools.product(*toxicity.options(word)):
        cost, state = sum(extra for _, extra in path), (0, 0, 0)
        for letter, _ in path:
            k = toxicity.LETTERS.find(letter) + 1 if letter else 0
            if letter == " " and state == (0, 0, 0):
                cost = math.inf
            if letter:
                cost -= model[state][k]
                state = (*state[1:], k) if k else (0, 0, 0)
        best = min(best, (cost - model[state][0], "".join(letter for letter, _ in path)))
    return best[1]


@pytest.mark.parametrize("word", ["st*p", "a**b", "* b", "a * b", "a* *b", "**t", "f**", "i* *", "1d10t", "moo*n", "$*!t", "*", "b"])
def test_equals_all_paths(model, word):
    assert toxicity.restore(word, model, toxicity.Endings(model)) == likeliest(word, model)


def test_long_runs_of_asterisks_cost_little_more_than_short_ones(model):
    endings = toxicity.Endings(model)
    started = time.monotonic()
    for word in ("a{}b", "a{}", "{}b"):
        assert toxicity.restore(word.format("*" * 5000), model, endings) == toxicity.restore(word.format("*" * 100), model, endings)
    assert toxicity.restore("* " * 1000 + "b", model, endings)
    assert len(endings) < 1000
    assert time.monotonic() - started < 20
