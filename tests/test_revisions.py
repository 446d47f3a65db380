"""Value history and revision rates over several runs, worked out by hand."""

from __future__ import annotations

from panelkit.plans import ingest
from tests.panel_builder import body, dec, landing_row, page_row, record, request_row, run_row, ts, write_panel

RUNS = [202507070600, 202507140600, 202507210600]


def revised_panel(spark):
    """K goes 1, 2, 2, 1; N is stored without a value; M is new; L is never delivered."""
    values = [{"K": 2, "N": 5}, {"K": 2, "M": 7}, {"K": 1, "M": 8, "N": 5}]
    return write_panel(
        spark,
        runs=[run_row(r, ts(168 * i)) for i, r in enumerate(RUNS)],
        requests=[request_row(i, r, "I1", ["K", "M", "N"]) for i, r in enumerate(RUNS)],
        pages=[page_row(i, i, "I1", 1, body([record(e, "2020", v) for e, v in vs.items()])) for i, vs in enumerate(values)],
        landing=[landing_row("K", "I1", 2020, 1), landing_row("N", "I1", 2020, None), landing_row("L", "I1", 2020, 3)])


def test_history_closes_each_version_when_the_next_starts(spark):
    rows = ingest.observation_history(spark, revised_panel(spark)).orderBy("entity_code", "version").collect()
    at = [ts(-500), ts(0), ts(168), ts(336)]
    want = [("K", 1, 1, at[0], at[1]), ("K", 2, 2, at[1], at[3]), ("K", 3, 1, at[3], None),
            ("L", 1, 3, at[0], None),
            ("M", 1, 7, at[2], at[3]), ("M", 2, 8, at[3], None),
            ("N", 1, None, at[0], at[1]), ("N", 2, 5, at[1], None)]
    seconds = lambda t: t and t.timestamp()
    assert [(r.entity_code, r.version, r.value, seconds(r.valid_from), seconds(r.valid_to)) for r in rows] == [
        (e, n, dec(v), seconds(a), seconds(b)) for e, n, v, a, b in want]


def test_current_versions_are_the_replayed_table(spark, sf_small):
    current = ingest.observation_history(spark, sf_small).where("valid_to IS NULL")
    key = ["entity_code", "indicator_code", "year", "value"]
    replayed = ingest.replay_feed_history(spark, sf_small).select(key)
    assert current.select(key).exceptAll(replayed).count() == 0
    assert replayed.exceptAll(current.select(key)).count() == 0


def test_revision_rate_counts_changed_numbers_only(spark):
    rows = ingest.indicator_revision_rate(spark, revised_panel(spark)).orderBy("run_id").collect()
    # Before the runs K and L have values, then N too, then M too.
    assert [(r.run_id, r.n_stored, r.n_revised) for r in rows] == [(RUNS[0], 2, 1), (RUNS[1], 3, 0), (RUNS[2], 4, 2)]
    assert [r.revision_rate for r in rows] == [0.5, 0.0, 0.5]


def test_gap_moves_are_split_into_revised_and_new_values(spark):
    """The second run fails for one indicator, so what it landed counts with the third."""
    delivered = [[("F1", 4), ("B1", 10)], [("F2", 8)], [("F1", 6), ("F2", 8), ("B2", 20)]]
    folder = write_panel(
        spark,
        runs=[run_row(r, ts(168 * i)) for i, r in enumerate(RUNS)],
        requests=[request_row(i, r, "I1", ["F1", "F2", "B1", "B2"]) for i, r in enumerate(RUNS)] + [request_row(9, RUNS[1], "I2", ["F1"])],
        pages=[page_row(i, i, "I1", 1, body([record(e, "2020", v) for e, v in vs])) for i, vs in enumerate(delivered)],
        landing=[landing_row("F1", "I1", 2020, 2), landing_row("B1", "I1", 2020, 10), landing_row("F1", "I1", 2019, 1),
                 landing_row("B2", "I1", 2020, None), landing_row("unlisted", "I1", 2020, 5)],
        entities=[(e, e, e[0] == "F", e[0] == "B", None, None) for e in ("F1", "F2", "B1", "B2")],
        indicators=[("I1", "I1", "digital", "u", True), ("I2", "I2", "digital", "u", True)])
    rows = ingest.explain_gap_moves(spark, folder).orderBy("run_id").collect()
    # First run: F1 2 -> 4.  Third: F1 4 -> 6, then F2 = 8 (Focus 6 -> 7) and B2 = 20 (Benchmark 10 -> 15).
    assert [tuple(r) for r in rows] == [
        (RUNS[0], "I1", 2020, dec(8), dec(6), dec(-2), dec(0)),
        (RUNS[2], "I1", 2020, dec(6), dec(8), dec(-2), dec(4))]


def test_gaps_after_moves_are_those_each_refresh_leaves(spark, sf_small):
    left = {(r.run_id, r.indicator_code, r.year): r.gap_benchmark_minus_focus for r in ingest.gap_after_each_refresh(spark, sf_small).collect()}
    runs = sorted({key[0] for key in left})
    moves = {(r.run_id, r.indicator_code, r.year): r for r in ingest.explain_gap_moves(spark, sf_small).collect()}
    assert moves
    for key, r in moves.items():
        assert abs(r.gap_after - left[key]) < dec("1e-15")
        before = left.get((runs[runs.index(key[0]) - 1], *key[1:])) if key[0] != runs[0] else r.gap_before
        assert (before is None) == (r.gap_before is None)
        if before is not None:
            assert abs(r.gap_before - before) < dec("1e-15")
            assert r.gap_before + r.revision_effect + r.entry_effect == r.gap_after
    unmoved = [k for k in left if k not in moves and k[0] != runs[0]]
    assert all(left[k] == left.get((runs[runs.index(k[0]) - 1], *k[1:])) for k in unmoved)
