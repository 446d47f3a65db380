"""Removing byte strings that repeat across documents, by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move it many times over.  Two reductions keep the sort small and its result
exact.  Each string of MATCH bytes has one anchor, the smallest hash among its GRAM-byte pieces, so equal strings have
equal anchors and only suffixes that start at anchors are sorted.  And anchors whose hash occurs in one document only are
dropped first.  Tasks sort the remaining suffixes into runs and exchange them front-coded; the receiving tasks merge
runs with a loser tree that compares common-prefix lengths and never reads a known prefix again.  Those lengths then tell
which strings are equal.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.skew import attach_groups
from panelkit.session import JobTables

MATCH = 50
GRAM = 20
REACH = MATCH - GRAM
POSITION_BITS = 24
SEGMENT = (1 << POSITION_BITS) - MATCH
# Anchors that one task checks for repeats; 32 bits then tell them apart with few false alarms.
ANCHORS_PER_PART = 1_000_000
BYTES_PER_ANCHOR = 16
HELD_BYTES = 64 << 20
RESOLVED_ROWS = 1 << 17
C1, C2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * C1) ^ b
    h *= C2
    return h ^ (h >> np.uint64(29))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``position, hash, first, last`` of the anchors; the strings starting at first to last have that anchor."""
    found = [segment_anchors(data[at:at + SEGMENT + MATCH - 1], at) for at in range(0, max(len(data) - MATCH + 1, 0), SEGMENT)]
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def segment_anchors(data: bytes, offset: int):
    x = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    h4 = x
    for k in (1, 2):
        h4 = mix(h4[:-k], h4[k:])
    h16 = h4
    for k in (4, 8):
        h16 = mix(h16[:-k], h16[k:])
    grams = mix(h16[:len(x) - GRAM + 1], h4[16:])
    # The position in the low bits makes the first of equal hashes the smallest.
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    for k in (1, 2, 4, 8, 15):  # minimum over REACH + 1 = 31 neighbours
        least = np.minimum(least[:-k], least[k:])
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    last = np.concatenate((first[1:] - 1, [len(at) - 1]))
    at = at[first]
    return at + offset, mix(grams[at], grams[at]), first + offset, last + offset


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    values, starts = np.unique(part[order], return_index=True)
    yield from zip(values.tolist(), np.split(order, starts[1:]))


def texts_held(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows with a text in their last column, in lists of bounded size."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append((*(v.as_py() for v in row[:-1]), row[-1].as_py().encode()))
            size += len(rows[-1][-1])
            if size >= HELD_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def record(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def repeated_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """``id, tag, anchor``: one row for each anchor of a document whose hash another document has too.

    ``anchor`` holds the part in its upper and the hash in its lower 32 bits.  Rows grow with the repeated text alone,
    whatever the number of parts.
    """

    def send(batches):
        for rows in texts_held(batches):
            hashes = [anchors(r[-1])[1] for r in rows]
            doc = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
            hashes = np.concatenate(hashes)
            ids, tags = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
            out = {"part": [], "ids": [], "tags": [], "counts": [], "hashes": []}
            for part, at in by_part(part_of(hashes, parts)):
                docs, counts = np.unique(doc[at], return_counts=True)
                for name, value in zip(out, (part, ids[docs].tobytes(), tags[docs].astype(np.uint32).tobytes(),
                                             counts.astype(np.uint32).tobytes(), hashes[at].astype(np.uint32).tobytes())):
                    out[name].append(value)
            yield record(out | {"part": pa.array(out["part"], pa.int32())})

    def answer(batches):
        for blobs in keyed(batches, 1):
            ids, tags, counts, hashes = (np.frombuffer(b"".join(b[k] for b in blobs), t) for k, t in enumerate((np.int64, np.uint32, np.uint32, np.uint32), 1))
            doc = np.repeat(np.arange(len(ids)), counts)
            order = np.argsort(hashes, kind="stable")
            h, owner = hashes[order], ids[doc[order]]
            starts = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
            several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
            keep = np.zeros(len(h), bool)
            keep[order] = np.repeat(several, np.diff(np.concatenate((starts, [len(h)]))))
            anchor = hashes[keep].astype(np.int64) | np.int64(blobs[0][0] << 32)
            yield record({"id": ids[doc[keep]], "tag": tags[doc[keep]].astype(np.int64), "anchor": anchor})

    blobs = texts.select("id", "tag", "text").mapInArrow(send, "part int, ids binary, tags binary, counts binary, hashes binary")
    return blobs.repartition("part").sortWithinPartitions("part").mapInArrow(answer, "id long, tag long, anchor long")


def keyed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple]]:
    """The rows of a sorted partition, one list per value of the first ``width`` columns."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:width] != key:
                if rows:
                    yield rows
                key, rows = row[:width], []
            rows.append(row)
    if rows:
        yield rows


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    n = min(len(a), len(b))
    while start < n and a[start] == b[start]:
        start += 1
    return start


def front_coded(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as the length shared with the one before, the length of the rest, and the rests."""
    shared, rests, before = bytearray(), [], b""
    for s in strings:
        n = len(s) if s == before else common_prefix(before, s)
        shared.append(n)
        rests.append(s[n:])
        before = s
    return bytes(shared), bytes(map(len, rests)), b"".join(rests)


def decoded(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    before, at = b"", 0
    for n, length in zip(shared, lengths):
        before = before[:n] + rests[at:at + length]
        at += length
        yield n, before


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs; yields ``run, shared, string``, with ``shared`` the common prefix with the string before.

    Each losing string keeps the prefix length it shares with the winner it lost to.  Of two strings that share different
    lengths with the last winner, the one that shares more is smaller, so only equal lengths need bytes compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    current = [next(r, None) for r in runs] + [None] * (size - len(runs))
    shared, strings = [0] * size, [c and c[1] for c in current]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x, y, shared[a])
        if x[n:n + 1] <= y[n:n + 1]:
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners = list(range(size))
    while len(winners) > 1:
        level = len(winners) // 2
        games = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [loser for _, loser in games]
        winners = [winner for winner, _ in games]
    top = winners[0]
    while strings[top] is not None:
        yield top, shared[top], strings[top]
        # A run's next string shares with its last one what front coding says.
        following = next(runs[top], None)
        shared[top], strings[top] = following or (0, None)
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def neighbours_shared(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by their bytes read backwards, and how many of those each shares with the row ahead of it."""
    backwards = np.zeros((len(before), 32), np.uint8)
    backwards[:, :REACH] = before[:, ::-1]
    order = np.lexsort(backwards.view(">u8").astype(np.uint64).T[::-1])
    backwards = backwards[order]
    differs = np.ones((len(before), 33), bool)
    differs[1:, :32] = backwards[1:] != backwards[:-1]
    shared = differs.argmax(axis=1)
    shared[:1] = 0
    return order, shared


def resolve(shared: np.ndarray, before: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Bit k of a row is set if the string that starts k bytes before its anchor is in a document with a smaller id.

    Rows are suffixes in sorted order: ``shared`` is the prefix length that the merge found between each and the one ahead of
    it, ``before`` the REACH bytes before the anchor, ``low`` to ``high`` the offsets that count.  Two such strings are equal if
    no suffix between theirs shares less than MATCH - k bytes with its neighbour and the k bytes before the anchors are equal.
    """
    covered = np.zeros(len(ids), np.uint32)
    order, back_shared = neighbours_shared(before)
    behind = np.empty(len(ids), np.int64)
    by_id = np.argsort(ids, kind="stable")
    for back in range(REACH + 1):
        rows = by_id[(low[by_id] <= back) & (back <= high[by_id])]
        if len(rows) < 2:
            continue
        behind[order] = np.cumsum(back_shared < back)
        same = (np.cumsum(shared < MATCH - back) * (len(ids) + 1) + behind)[rows]
        grouped = np.argsort(same, kind="stable")
        rows, same = rows[grouped], same[grouped]
        starts = np.flatnonzero(np.concatenate(([True], same[1:] != same[:-1])))
        least = np.repeat(ids[rows[starts]], np.diff(np.concatenate((starts, [len(rows)]))))
        covered[rows[ids[rows] > least]] |= np.uint32(1 << back)
    return covered


def suffix_runs(texts: DataFrame, parts: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at repeated anchors, of ``texts(id, tag, repeated, text)``.

    Of suffixes in one run with the same bytes around them, only that with the smallest id is sent to the merge, since all
    strings of the others are repeats.  A passage in very many documents thus sends a few rows per run.  Those repeats are
    ``known`` and travel in rows of their own, under part numbers from ``parts`` on.
    """

    def sort(batches):
        for rows in texts_held(batches):
            entries: dict[int, list] = {}
            least: dict[tuple, int] = {}
            for id_, tag, repeated, data in rows:
                at, hashes, first, last = anchors(data)
                part, lower = part_of(hashes, parts), hashes.astype(np.uint32).astype(np.uint64)
                wanted = np.isin(lower | (part.astype(np.uint64) << np.uint64(32)), np.array(repeated, np.uint64))
                for k, p, low, high in zip(*(v[wanted].tolist() for v in (part, at, at - last, at - first))):
                    # The bytes that its strings consist of: up to high before the anchor, up to MATCH - low from there on.
                    around = (data[p:p + MATCH - low], data[p - high:p], low)
                    if least.setdefault(around, id_) > id_:
                        least[around] = id_
                    entries.setdefault(k, []).append((around, id_, tag, p, high))
            out = {k: [] for k in ("part", "shared", "lengths", "rests", "owners", "before")}
            known = []
            for part, found in entries.items():
                known += [(id_, tag, p, (2 << high) - (1 << around[2])) for around, id_, tag, p, high in found if id_ > least[around]]
                found = sorted(e for e in found if e[1] == least[e[0]])
                owners = np.array([(id_, tag, p, around[2], high) for around, id_, tag, p, high in found], np.int64).tobytes()
                for name, value in zip(out, (part, *front_coded([e[0][0] for e in found]), owners,
                                             b"".join(e[0][1].rjust(REACH, b"\0") for e in found))):
                    out[name].append(value)
            if known:
                for name, value in zip(out, (parts + rows[0][0] % parts, b"", b"", b"", np.array(known, np.int64).tobytes(), b"")):
                    out[name].append(value)
            yield record({k: pa.array(v, pa.int32() if k == "part" else pa.binary()) for k, v in out.items()})

    schema = "part int, shared binary, lengths binary, rests binary, owners binary, before binary"
    return texts.select("id", "tag", "repeated", "text").mapInArrow(sort, schema)


def covered_strings(runs: DataFrame, parts: int) -> DataFrame:
    """``id, tag, at, covered``: for each anchor, which strings around it an earlier document holds (see ``resolve``)."""

    def decided(o: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
        return record({"id": o[:, 0], "tag": o[:, 1], "at": o[:, 2], "covered": covered.astype(np.int64)})

    def merge(batches):
        for blobs in keyed(batches, 1):
            if blobs[0][0] >= parts:
                for blob in blobs:
                    known = np.frombuffer(blob[4], np.int64).reshape(-1, 4)
                    yield decided(known, known[:, 3])
                continue
            owners = np.frombuffer(b"".join(b[4] for b in blobs), np.int64).reshape(-1, 5)
            before = np.frombuffer(b"".join(b[5] for b in blobs), np.uint8).reshape(-1, REACH)
            following = np.cumsum([0] + [len(b[1]) for b in blobs]).tolist()
            lengths, places = bytearray(), array("q")

            def settle():
                o = owners[places]
                bits = resolve(np.frombuffer(bytes(lengths), np.uint8), before[places], o[:, 0], o[:, 3], o[:, 4])
                return decided(o[bits > 0], bits[bits > 0])

            for run, shared, _ in merged([decoded(*b[1:4]) for b in blobs]):
                # Suffixes with different anchors have no string in common, so a batch may end between them.
                if shared < GRAM and len(places) >= RESOLVED_ROWS:
                    yield settle()
                    lengths, places = bytearray(), array("q")
                lengths.append(shared)
                places.append(following[run])
                following[run] += 1
            if places:
                yield settle()

    return runs.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "id long, tag long, at long, covered long")


def removed_runs(length: int, at: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Start and end of the maximal runs that the covered strings make up."""
    edges = np.zeros(length + 1, np.int64)
    for back in range(REACH + 1):
        starts = at[(covered >> back) & 1 == 1] - back
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + MATCH, -1)
    inside = np.concatenate(([0], (np.cumsum(edges[:-1]) > 0).astype(np.int8), [0]))
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2)


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a MATCH-byte string that also starts in a document with a smaller id.

    Texts are judged as UTF-8 bytes of the input, and matches never cross documents.  Returns ``id, n_bytes, n_removed, n_spans,
    kept_sha256`` and, unless ``with_text`` is off, ``kept`` (binary), one row per input row.  NULL texts are empty.  Copies of
    an earlier text of at least MATCH bytes lose everything without taking part in the sort.  Rows with one id do not
    remove each other's strings; rows with a NULL id stay whole and remove nothing.  Other columns are ignored.
    """
    tables = JobTables(docs.sparkSession, "suffix_dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.crc32(text.cast("binary")).alias("tag"))
    thin = rows.select("id", "tag", F.sha2("text", 256).alias("key"), F.octet_length("text").cast("long").alias("n_bytes"))
    groups = thin.where("id IS NOT NULL").groupBy("key").agg(F.min("id").alias("first_id"), F.first("tag").alias("first_tag"),
                                                            F.first("n_bytes").alias("size"), F.count(F.lit(1)).alias("copies"))
    groups = tables.write(groups, "texts")
    parts = int((groups.agg(F.sum("size")).first()[0] or 0) // (BYTES_PER_ANCHOR * ANCHORS_PER_PART)) + 1
    parts = max(parts, docs.sparkSession.sparkContext.defaultParallelism)
    firsts = groups.where(F.col("size") >= MATCH).select(F.col("first_id").alias("id"), F.col("first_tag").alias("tag")).distinct()

    repeated = tables.write(repeated_anchors(rows.where((F.length("text") > 0) & F.col("id").isNotNull()).join(firsts, ["id", "tag"], "left_semi")
                                             .dropDuplicates(["id", "tag"]), parts), "repeated")
    wanted = repeated.groupBy("id", "tag").agg(F.collect_list("anchor").alias("repeated"))
    runs = suffix_runs(rows.join(wanted, ["id", "tag"]).dropDuplicates(["id", "tag"]), parts)
    covered = tables.write(covered_strings(runs, parts), "covered")
    spans = covered.groupBy("id", "tag").agg(F.collect_list(F.struct("at", "covered")).alias("strings"))
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + with_text]

    def cut(batches):
        for batch in batches:
            out = []
            for id_, text, whole, strings in zip(*batch.columns):
                data, at = text.as_py().encode(), strings.values
                runs = np.array([[0, len(data)]]) if whole.as_py() else np.zeros((0, 2), int)
                if at is not None and not len(runs):
                    runs = removed_runs(len(data), at.field("at").to_numpy(), at.field("covered").to_numpy())
                edges = [0, *runs.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((id_.as_py(), len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept)[:len(names)])
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(names), types)], names=names)

    # Rows with one id and tag have one text, so the thin decisions find their texts by those.
    judged = attach_groups(thin, groups, "key", "copies", "id")
    whole = judged.where((F.col("id") > F.col("first_id")) & (F.col("n_bytes") >= MATCH)).select("id", "tag").distinct()
    decided = spans.withColumn("whole", F.lit(False)).unionByName(whole.withColumn("whole", F.lit(True)), allowMissingColumns=True)
    judged = rows.join(decided, ["id", "tag"], "left").withColumn("whole", F.coalesce("whole", F.lit(False)))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return judged.select("id", "text", "whole", "strings").mapInArrow(cut, schema).withColumnRenamed("id", id_col)
