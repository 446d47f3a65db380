"""Vector codes against a plain computation; all vectors are made up for the tests."""

import math
import random
from collections import Counter

from panelkit.llm import vector_codes

# Extra columns carry names that the operator uses itself.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, code string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "i", "c", 1) for r in rows], SCHEMA)


def plain_codes(rows, parts, entries, rounds):
    """``id, code, error, label`` of the rows by comparing every part with every entry."""
    cut = lambda v: [[math.floor(4096 * x) for x in v[i * len(v) // parts:(i + 1) * len(v) // parts]] for i in range(parts)]
    vectors = [(i, cut(v), label) for i, v, label in sorted(rows, key=lambda r: (r[0], r[1]))]
    books = [[v[p] for _, v, _ in vectors[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in vectors:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    out = []
    for i, v, label in vectors:
        found = [nearest(part, book) for part, book in zip(v, books)]
        out.append((i, "".join(f"{c:02x}" for _, c in found), sum(e for e, _ in found), label))
    return out


def test_codes_equal_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 50)
    rng = random.Random(5)
    rows = [(i, [rng.randint(-40, 40) / 64 for _ in range(8)], rng.choice([None, 0, 1])) for i in range(200)]
    rows += [rows[3], rows[3], (300, rows[7][1], 1)]
    odd = [(-9, None, 1), (-8, [], 1), (-7, [0.5] * 7, 1), (400, [0.5] * 16, 1), (-6, [0.5] * 7 + [None], 1),
           (-5, [0.5] * 7 + [float("nan")], 1), (-4, [0.5] * 7 + [float("-inf")], 1), (-3, [1e9] * 8, 1)]
    found = vector_codes.encode(frame(spark, rows + odd).repartition(5), parts=4, entries=6, rounds=3).collect()
    expected = plain_codes(rows, 4, 6, 3)
    by_label = Counter()
    for *_, error, label in expected:
        by_label[label] += error
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found) == sorted(
        (i, code, error, by_label[label]) for i, code, error, label in expected)
    assert len({r["codebooks_sha256"] for r in found}) == 1


def test_fewer_vectors_than_entries_are_stored_exactly(spark):
    rows = [(2, [0.25] * 8, None), (1, [-0.5] * 8, None)]
    found = {r["vec_id"]: r for r in vector_codes.encode(frame(spark, rows)).collect()}
    assert found[1]["code"] == "00" * 8 and found[2]["code"] == "01" * 8 and found[1]["label_error"] == 0


def test_no_usable_vector_gives_no_rows(spark):
    assert vector_codes.encode(frame(spark, [(1, None, 1)])).count() == 0
    assert vector_codes.encode(frame(spark, [(1, None, 1)]).where("false")).count() == 0
