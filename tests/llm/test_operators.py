"""Corpus operators against plain Python on small texts; all rows are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from panelkit.llm import (decontamination, exact_dedup, line_dedup, near_dedup, packing, pii, queries, suffix_dedup,
                          token_counts, toxicity, warc)
from panelkit.session import JobTables, settings

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, key string, id string, copies int, size int, part int, _text string"


def documents():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = text(120)
    near = base.split()
    near[60] = "changed"
    shared = text(15)
    return [(5, base), (3, " ".join(near)), (9, base.replace(" ", "\n", 3)), (1, text(80)), (2, shared + "\n" + text(30)),
            (4, text(30) + "\n" + shared), (6, None), (7, ""), (8, "   "), (10, "One two"), (11, "one  TWO"), (12, text(6000)),
            (13, text(9)), (13, text(9)), (5, base), (None, text(20)), (14, "é😀 " * 40), (15, "x" * 5000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", "i", 1, 2, 3, "t") for i, t in documents()], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "exact": exact_dedup.exact_duplicates,
    "near": near_dedup.near_duplicates,
    "lines": line_dedup.repeated_lines,
    "strings": suffix_dedup.repeated_strings,
    "pii": pii.personal_data,
    "tokens": lambda d: token_counts.count_tokens(d, vocabulary(queries.WORD_VOCABULARY)),
    "packing": lambda d: packing.pack_documents(d, vocabulary(queries.BYTE_RANKS), queries.BYTE_SPECIAL, queries.END_OF_DOCUMENT),
    "leaks": lambda d: decontamination.contaminated(d, d.sparkSession.createDataFrame([(1, "a b c d e. f")], "item_id long, text string")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_exact_duplicates(docs):
    rows = documents()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    for r in exact_dedup.exact_duplicates(docs).collect():
        same = [i for (i, _), t in zip(rows, plain) if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"]]
        assert r["group_size"] == len(same)
        assert r["keep_id"] == min((i for i in same if i is not None), default=None)
        assert r["kept"] == (r["doc_id"] == r["keep_id"])


@pytest.mark.parametrize("long_list, percent", [(3, 75), (100, 75), (3, 90)])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, long_list, percent):
    monkeypatch.setattr(line_dedup, "LONG_LIST", long_list)
    rng = random.Random(2)
    bases = [[f"b{k}w{i}" for i in range(n)] for k, n in enumerate((9, 20, 45, 90))]
    rows = []
    for i in range(40):
        lines = []
        for base in bases:
            words = list(base)
            for _ in range(rng.randint(0, len(words) // 5)):
                words[rng.randrange(len(words))] = f"v{rng.randrange(30)}"
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines)))
    earlier, want = [], {}
    for i, text in rows:
        want[i] = []
        for at, line in enumerate(text.split("\n")):
            words = set(line.split())
            if any(100 * len(words & e) >= percent * len(words | e) for e in earlier):
                want[i].append(at)
            earlier.append(words)
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), percent / 100).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in found} == want


def test_variants_of_a_line_go_and_settings_stay(spark):
    lines = [[f"l{k}w{i}" for i in range(40)] for k in range(3)]
    rows = [(i, "\n".join(" ".join([*line[1:], f"v{i}"]) for line in lines)) for i in range(30)]
    before = {key: spark.conf.get(key, None) for key in line_dedup.FILTER_EARLY}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in found} == {i: [0, 1, 2] if i else [] for i, _ in rows}
    assert before == {key: spark.conf.get(key, None) for key in line_dedup.FILTER_EARLY}


def test_short_lines_and_lines_with_one_other_word(spark):
    line = "one two three four five six seven eight"
    rows = [(1, f"\nmenu\nhome page\n{line}"), (2, f"\nhome page\nhome\n{line.replace('four', 'other')}\nmenu\n")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in found} == {1: [], 2: [1, 3, 4]}


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i for i, r in found.items() if r["component_id"] == 3} == {3, 5, 9}
    assert found[11]["component_id"] == 10 and not found[11]["kept"]
    assert all(found[i]["n_shingles"] == 0 and found[i]["kept"] for i in (6, 7, 8))
    assert found[1]["n_shingles"] == 76


def test_a_copy_without_id_leaves_its_group_together(spark):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join(words[:-1] + ["other"])
    rows = [(None, text), (4, text), (2, text), (7, near), (None, "stands all alone here"), (None, "stands all alone here")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in found) == [
        ("2", "2", True), ("4", "2", False), ("7", "2", False), ("None", "2", False), ("None", "None", True), ("None", "None", True)]


def test_near_duplicates_in_a_large_group_of_variants(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(100)] = f"v{rng.random()}"
        rows.append((i, " ".join(words)))
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for _, t in rows]
    root = list(range(300))
    for _ in range(300):
        new = [min(root[j] for j in range(300) if 100 * len(a & sets[j]) >= 75 * len(a | sets[j])) for a in sets]
        if new == root:
            break
        root = new
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))


def test_short_lines_match_by_similarity_too(spark):
    """Every line of one to eight words against brute force; 3 of 4 and 4 of 5 words are enough."""
    words = "one two three four five six seven eight".split()
    lines = [words[:n] for n in (4, 5, 3, 2, 1, 8, 6, 7)] + [words[1:n] for n in range(3, 9)] + [[], words[:3] + ["other"]]
    alike = lambda a, b: a and b and 4 * len(set(a) & set(b)) >= 3 * len(set(a) | set(b))
    want = [i for i, line in enumerate(lines) if any(alike(line, earlier) for earlier in lines[:i])]
    rows = [(1, "\n".join(map(" ".join, lines)))]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert found["removed_lines"] == want and {1, 2} <= set(want)


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(2, "short line\n" + line), (1, line + " more\nother words that stay right here now"), (3, "short line\n" + line.upper()), (4, None)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["removed_lines"] for r in found.collect()} == {1: [], 2: [1], 3: [0, 1], 4: []}
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), found)
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[2] == "short line" and texts[3] == ""


def test_repeated_strings(docs):
    check_repeated_strings(docs, documents())


def test_a_passage_in_a_third_of_all_documents(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(400)
    rows = [(i, text(rng.randint(0, 90)) + passage[rng.choice((0, 0, 7)):] * (i % 3 == 0) + text(60)) for i in range(240)]
    check_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def check_repeated_strings(docs, rows):
    """Compare with a plain search for every 50-byte string."""
    rows = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in rows:
        for k in range(len(b) - 49) if i is not None else ():
            first[b[k:k + 50]] = min(first.get(b[k:k + 50], i), i)
    expected = []
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 49) if i is not None else ():
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((str(i), len(b), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = suffix_dedup.repeated_strings(docs).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in found) == sorted(expected)
    assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in found)


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(5)]
    merged = list(suffix_dedup.merged([suffix_dedup.decoded(*suffix_dedup.front_coded(r)) for r in runs]))
    strings = [s for _, _, s in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert [n for _, n, _ in merged[1:]] == [suffix_dedup.common_prefix(a, b) for a, b in zip(strings, strings[1:])]


def test_token_counts_and_packing(docs):
    tokenizers = pytest.importorskip("tokenizers")
    words = tokenizers.Tokenizer.from_file(vocabulary(queries.WORD_VOCABULARY))
    pieces = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    size = lambda t, text: len(t.encode(text or "", add_special_tokens=False).ids)
    expected = sorted((str(i), size(words, t)) for i, t in documents())
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in OPERATORS["tokens"](docs).collect()) == expected
    packed = OPERATORS["packing"](docs).collect()
    total = sum(size(pieces, t) + 1 for _, t in documents())
    assert sum(r["length"] for r in packed) == total
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] for r in packed)
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= -(-total // 1024) + 1


def test_packing_respects_every_limit():
    limits = packing.Limits(tokens=100, documents=3, attention=4000)
    fill = {}
    for length, a, b, first, per, offset in packing.place_lengths({50: 4, 20: 9, 5: 30}, limits):
        for k in range(b - a):
            fill.setdefault(first + k // per, []).append(length)
    assert sorted(n for f in fill.values() for n in f) == [5] * 30 + [20] * 9 + [50] * 4
    assert all(sum(f) <= 100 and len(f) <= 3 and sum(n * n for n in f) <= 4000 for f in fill.values())


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ü", "<p>x</p>"), (1, "http://b", "<p>x</p>"), (2, None, None), (4, "u", ""), (5, "v", "é" * 10000)]
    folder = JobTables(spark, "test").path("archives")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert found[5]["payload"].decode() == "é" * 10000 and found[3]["payload_bytes"] == 8


def test_personal_data(spark):
    text = "😀 mail a.b@x.co, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, +1 (555) 010-9999."
    row = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["base"]] == [
        ("email", "a.b@x.co"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_numbers_that_fail_as_cards_are_judged(spark, monkeypatch):
    seen = []

    def accept(candidates, tables):
        seen.extend(candidates.select("value", "label").collect())
        return candidates.where("label IS NULL")

    monkeypatch.setattr(pii, "judged", accept)
    # Numbers made up for the test.
    text = "call 555-123-4567 or (555) 123-9999, not 4111 1111 1111 1112, or +1 (555) 010-9999"
    row = pii.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {"555-123-4567", "(555) 123-9999"} <= {s["value"] for s in row["added"]}
    assert [r["value"] for r in seen if r["label"] == 0] == ["4111 1111 1111 1112"]


def test_trees_learn_from_every_labelled_span(spark):
    """Numbers made up for the test, in more rows than any bounded training set would hold."""
    n, tables = 50_010, JobTables(spark, "pii_test")
    spans = spark.range(n).select(F.col("id").alias("row"), F.lit("phone").alias("kind"), F.lit(0).cast("long").alias("start"), F.lit(9).cast("long").alias("end"),
                                  F.lit("555-12345").alias("value"), F.lit("").alias("before"), F.lit("").alias("after"),
                                  F.when(F.col("id") > 0, 1).otherwise(0).alias("label"))
    assert pii.judged(spans, tables).isEmpty()  # One wrong span is too few to learn from.
    assert spark.read.parquet(tables.path("labelled")).count() == n


def test_benchmark_items_are_found(spark, docs):
    question, answer = "which of these rivers runs through the old town of lorem", "the quiet ipsum river in the north"
    texts = [(1, f"aaa bbb {question.upper()}? ccc {answer}!"), (2, question), (3, None), (4, "unrelated words only")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question, answer), (8, None, None)], "item_id long, question string, answer string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(rows, benchmark).collect()] == [(1, 7)]
    assert {r["doc_id"] for r in decontamination.without_benchmark(rows, benchmark).collect()} == {2, 3, 4}


def test_benchmark_items_of_one_text_are_found_without_their_last_sentence(spark):
    item = "which of these rivers runs through the old town of lorem and on to the sea. ipsum"
    rows = spark.createDataFrame([(1, "aaa " + item.replace("ipsum", "dolor")), (2, "which of these rivers is it")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(rows, benchmark).collect()] == [(1, 7)]


def test_disguised_toxic_words(spark, sf_mid):
    docs = queries.table(spark, sf_mid, "documents")
    model = queries.toxicity_model(spark, sf_mid, docs)
    texts = [(1, "the st*pid thing"), (2, "a mooooron"), (3, "m o r o n"), (4, "the thing"), (5, None)]
    score = toxicity.toxicity_score(model, F.col("text"), spark)
    found = {r["doc_id"]: r["s"] for r in spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", score.alias("s")).collect()}
    assert min(found[1], found[2], found[3]) > 0.7 > 0.3 > max(found[4], found[5])


def test_signs_doubled_letters_and_gaps_are_decoded(spark):
    plain = "you are a clown and a loser or a stupid idiot they said to me as i was on the road"
    docs = spark.createDataFrame([(i, plain) for i in range(50)], "doc_id long, text string")
    words = toxicity.Words(toxicity.letter_model(docs))
    # Disguised spellings made up for the test.
    for text, meant in {"$tupid": {"stupid"}, "!diot": {"idiot"}, "(lown": {"clown"}, "stuupid": {"stupid"}, "(stupid)!": {"stupid"},
                        "you are a l o s e r": {"loser"}, "s t u p i d i d i o t": {"stupid", "idiot"}, "l 0 s e r": {"loser"},
                        "i d 1 o t.": {"idiot"}, "idiot***": {"idiot"}}.items():
        assert meant <= words.of_text(text), text
