"""Spelling variants against a comparison of all words; all texts are made up for the tests."""

import random
from collections import Counter

from panelkit.llm import spelling

# Extra columns carry names that the operator uses itself.
SCHEMA = "doc_id long, text string, word string, n int, near int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "w", 1, 2) for r in rows], SCHEMA)


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def lower(run):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in run)


def plain_variants(rows, least_length, least_count, dominance):
    counts = Counter(spelling.read_word("" if i is None else str(i), lower(run)) for i, t in rows for run in spelling.RUN.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= dominance * words[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words[form[w]] if form[w] else 0) for w, n in words.items())


def found_variants(docs, *limits):
    rows = spelling.spelling_variants(docs, *limits).collect()
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows)


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(7)
    # Few letters make runs of equal ones, words of all lengths and many neighbours.
    words = ["".join(rng.choice("aabÀé") for _ in range(rng.randint(1, 6))) for _ in range(250)]
    weights = [rng.choice([1, 1, 2, 10, 60]) for _ in words]
    rows = [(i, " ".join(rng.choices(words, weights, k=60))) for i in range(60)]
    rows += [rows[0], (None, rows[1][1]), (70, None), (71, ""), (72, "7 ; 8"), (73, "ab-AB_bA " * 3000)]
    for limits in ((1, 1, 2), (3, 4, 5)):
        assert found_variants(frame(spark, rows), *limits) == plain_variants(rows, *limits)


def test_ties_and_chains_of_forms(spark):
    text = " ".join(["garden"] * 150 + ["gardin"] * 30 + ["gardins"] * 6 + ["harbor"] * 40 + ["harbour"] * 8 + ["harboxr"] * 40)
    # An id whose checksum changes none of these words.
    id_ = next(i for i in range(1000) if all(spelling.read_word(str(i), w) == w for w in set(text.split())))
    found = {r["word"]: r for r in spelling.spelling_variants(frame(spark, [(id_, text)])).collect()}
    assert found["gardins"]["form"] == "gardin" and found["gardins"]["root"] == "garden"
    assert found["harbour"]["form"] == "harbor" and found["harbour"]["n_near"] == 2
    assert found["harbor"]["form"] is None and found["harbor"]["root"] == "harbor"


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(frame(spark, [(1, None), (2, "short words only")])).count() == 0
    assert spelling.spelling_variants(frame(spark, [(1, None)]).where("false")).count() == 0
