"""Physical plan shape: JVM-side expressions, pushed filters, pruned columns, one scan."""

from __future__ import annotations

from panelkit.operators import feed as feed_operators, marts as operators, revisions, upsert
from panelkit.plans import analytics, checks, feed, marts
from panelkit.plans.models import PanelModels
from panelkit.sources.tables import PanelInputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf_small):
    models = PanelModels.from_dir(spark, sf_small)
    for df in (marts.cohort_gap(spark, sf_small), models.wide,
               feed.feed_records(spark, sf_small), checks.check_suite(spark, sf_small),
               analytics.entity_rank_in_year(spark, sf_small)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_staging_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(marts.stage_observations(spark, sf_small))
    assert "PushedFilters: [IsNotNull(value)]" in text


def test_health_reads_only_needed_columns(spark, sf_small):
    text = plan_text(operators.panel_health(PanelModels.from_dir(spark, sf_small).staged))
    assert "ReadSchema: struct<entity_code:string,indicator_code:string,year:int,value:decimal(38,18),loaded_at:timestamp>" in text


def test_cohort_gap_scans_the_landing_table_once(spark, sf_small):
    text = plan_text(marts.cohort_gap(spark, sf_small))
    assert text.count("landing_observations.parquet") == 1


def merged_batch(spark, folder):
    inputs = PanelInputs(spark, folder)
    return inputs.landing, feed_operators.FeedPlan(inputs.runs, inputs.requests, inputs.pages).batches(), inputs.runs


def test_merges_shuffle_rows_by_key_once_and_sort_after_it(spark, sf_small):
    landing, batch, runs = merged_batch(spark, sf_small)
    for df in (upsert.upsert(landing, batch, runs), upsert.upsert_changes(landing, batch),
               revisions.indicator_revision_rate(revisions.value_states(landing, batch, runs))):
        text = plan_text(df)
        assert text.count("hashpartitioning(entity_code") == 1
        assert "max_by" not in text


def test_withdrawn_values_need_no_sort_before_the_shuffle(spark, sf_small):
    landing, batch, _ = merged_batch(spark, sf_small)
    assert "max_by" not in plan_text(upsert.withdrawn_values(landing, batch))


def test_not_null_counts_leave_out_sound_rows_while_scanning(spark, sf_small):
    assert "Or(IsNull(entity_code),IsNull(indicator_code))" in plan_text(checks.check_not_null(spark, sf_small))
