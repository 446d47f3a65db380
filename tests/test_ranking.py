"""Distributed exact ranks and medians against brute force, and approximate bounds."""

from __future__ import annotations

import math
import random

import numpy as np

from panelkit.operators import analytics
from panelkit.operators.ranking import value_positions
from panelkit.plans import analytics as analytics_jobs
from panelkit.plans import marts as mart_jobs
from panelkit.plans.models import PanelModels
from tests.panel_builder import landing_row, write_panel


def test_value_positions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One group holds most rows and one value most of that group; many small groups, ties and NULLs.
    for i in range(3000):
        g = "hot" if i % 3 else f"g{rng.randint(0, 40)}"
        v = None if i % 97 == 0 else 0 if i % 2 else rng.randint(-25, 25)
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id long, g string, v long")
    placed = value_positions(df, ["g"], "v", num_partitions=7).collect()
    assert len(placed) == len({(g, v) for _, g, v in rows})
    order = lambda v: -math.inf if v is None else v
    for r in placed:
        group = [order(v) for _, g, v in rows if g == r.g]
        assert r._n == group.count(order(r.v))
        assert r._before == sum(v < order(r.v) for v in group)
        assert r._total == len(group)


def test_rank_with_one_value_on_most_rows(spark):
    entities = [f"E{i:03}" for i in range(200)]
    landing = [landing_row(e, "I1", 2020, 0 if i >= 3 else i + 1) for i, e in enumerate(entities)]
    folder = write_panel(spark, landing=landing, entities=[(e, e, False, False, None, None) for e in entities],
                         indicators=[("I1", "one", "digital", "u", True)])
    rank = {r.entity_code: (r["rank"], r.n_ranked) for r in analytics_jobs.entity_rank_in_year(spark, folder).collect()}
    assert [rank[e][0] for e in entities[:3]] == [3, 2, 1]
    assert all(rank[e] == (4, 200) for e in entities[3:])


def test_cohort_median_matches_numpy(spark, sf_small):
    fact = PanelModels.from_dir(spark, sf_small).fact
    got = {(r.indicator_code, r.year, r.entity_group): r.median_value
           for r in analytics.cohort_median(fact, num_partitions=5).collect()}
    pdf = fact.where("entity_group IN ('Focus', 'Benchmark')").toPandas()
    for key, grp in pdf.groupby(["indicator_code", "year", "entity_group"]):
        want = float(np.median(grp["value"].astype(float)))
        assert math.isclose(got[key], want, rel_tol=1e-12, abs_tol=1e-12)


def test_entity_rank_in_year_brute_force(spark, sf_small):
    m = PanelModels.from_dir(spark, sf_small)
    got = analytics.entity_rank_in_year(m.staged, m.entities, m.indicators, num_partitions=4)
    rows = got.collect()
    pol = {r.indicator_code: r.lower_is_better
           for r in analytics.indicator_polarity(m.indicators).collect()}
    by = {}
    for r in rows:
        by.setdefault((r.indicator_code, r.year), []).append(r)
    for (ind, _), grp in by.items():
        for r in grp:
            better = sum(1 for o in grp if (o.value < r.value if pol[ind] else o.value > r.value))
            assert r.rank == better + 1 and r.n_ranked == len(grp)


def test_approx_median_within_rank_bound(spark, sf_mid):
    fact = PanelModels.from_dir(spark, sf_mid).fact
    approx = {(r.indicator_code, r.year, r.entity_group): (r.n, r.median_value)
              for r in analytics.cohort_median_approx(fact).collect()}
    pdf = fact.where("entity_group IN ('Focus', 'Benchmark')").toPandas()
    for key, grp in pdf.groupby(["indicator_code", "year", "entity_group"]):
        values = sorted(float(v) for v in grp["value"])
        n, m = approx[key]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        target = math.ceil(n / 2)
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, math.ceil(0.01 * n))


def test_approx_health_within_five_percent(spark, sf_mid):
    exact = mart_jobs.panel_health(spark, sf_mid).collect()[0]
    approx = mart_jobs.panel_health_approx(spark, sf_mid).collect()[0]
    for col in ("entities_present", "indicators_present"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]
    for col in ("last_refresh_at", "time_since_refresh", "total_observations", "earliest_year",
                "latest_year"):
        assert approx[col] == exact[col]
