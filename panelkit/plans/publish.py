"""Publishing jobs: layered schemas, seeds, staging views, mart tables and checks.

``build_marts`` is the transform step of a refresh: it points ``raw.observations``
at the landing table, loads the two metadata lists as typed seed tables,
publishes the staging models as views, rebuilds every mart table in full,
runs the 25 declared checks over the published relations and fails after
reporting when any check fails.  The fact is written once and the cohort
marts read the written fact, so the landing table is scanned once per build.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit import schemas
from panelkit.functions.clock import DEFAULT_AS_OF
from panelkit.operators import marts, quality
from panelkit.plans.checks import raise_for_status
from panelkit.sinks import catalog
from panelkit.sinks.landing import LandingStore
from panelkit.sources.tables import PanelInputs, table_path

# Staging models as SQL views over the raw layer and the seed tables.
STAGE_OBSERVATIONS_VIEW = (
    "SELECT entity_code, indicator_code, year, value, unit, obs_status, decimal_places, "
    "loaded_at FROM {raw}.observations WHERE value IS NOT NULL"
)
CLASSIFY_ENTITIES_VIEW = (
    "SELECT entity_code, entity_name, is_focus, is_benchmark, "
    "CASE WHEN is_focus THEN 'Focus' WHEN is_benchmark THEN 'Benchmark' ELSE 'Other' END "
    "AS entity_group, region, capital FROM {staging}.entity_metadata"
)
STAGE_INDICATORS_VIEW = (
    "SELECT indicator_code, indicator_name, category, unit, is_higher_better "
    "FROM {staging}.indicator_metadata"
)


@dataclass(frozen=True)
class Layers:
    """Schema names of the three layers."""

    raw: str = "raw"
    staging: str = "staging"
    marts: str = "marts"

    def all(self):
        return (self.raw, self.staging, self.marts)


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A hand-kept list as a typed DataFrame: CSV with a header or Parquet.

    CSV text keeps blanks, quotes (doubled inside quoted fields) and line breaks; an empty field is
    NULL.  A line or header that does not fit the schema fails the job.
    """
    if path.lower().endswith(".csv"):
        rows = spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", encoding="UTF-8",
                              multiLine=True, escape='"', enforceSchema=False)
        return rows.select([F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                            if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def load_seeds(spark: SparkSession, inputs: PanelInputs, layers: Layers = Layers(),
               lists: dict[str, str] | None = None) -> None:
    """Write both metadata lists as typed tables in the staging layer.

    ``lists`` gives the path of a list by table name, CSV or Parquet; by default they lie in the panel folder.
    """
    for name, schema in (("entity_metadata", schemas.ENTITY_METADATA),
                         ("indicator_metadata", schemas.INDICATOR_METADATA)):
        seed = read_seed(spark, (lists or {}).get(name, table_path(inputs.base_dir, name)), schema)
        catalog.materialize_table(seed, f"{layers.staging}.{name}")


def register_landing(spark: SparkSession, landing: str | LandingStore, layers: Layers = Layers()) -> None:
    """Expose the landing data, a folder of Parquet files or a store, as ``raw.observations`` (no copy)."""
    name = f"{layers.raw}.observations"
    if isinstance(landing, LandingStore):
        landing.register(name)
    else:
        catalog.register_external(spark, name, landing, catalog.schema_ddl(schemas.LANDING))


def publish_views(spark: SparkSession, layers: Layers = Layers()) -> dict[str, DataFrame]:
    """Publish the three staging models as views."""
    fmt = {"raw": layers.raw, "staging": layers.staging}
    return {
        "stage_observations": catalog.materialize_view(
            spark, f"{layers.staging}.stage_observations", STAGE_OBSERVATIONS_VIEW.format(**fmt)),
        "classify_entities": catalog.materialize_view(
            spark, f"{layers.staging}.classify_entities", CLASSIFY_ENTITIES_VIEW.format(**fmt)),
        "stage_indicators": catalog.materialize_view(
            spark, f"{layers.staging}.stage_indicators", STAGE_INDICATORS_VIEW.format(**fmt)),
    }


def publish_marts(spark: SparkSession, views: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
                  layers: Layers = Layers()) -> dict[str, DataFrame]:
    """Rebuild every mart table in full from the staging views."""
    m = layers.marts
    dim_ent = catalog.materialize_table(marts.dim_entities_from_staged(views["classify_entities"]),
                                        f"{m}.dim_entities")
    dim_ind = catalog.materialize_table(views["stage_indicators"], f"{m}.dim_indicators")
    fact = catalog.materialize_table(
        marts.fact_observations(views["stage_observations"], dim_ent, dim_ind),
        f"{m}.fact_observations")
    gap = catalog.materialize_table(marts.cohort_gap(fact), f"{m}.cohort_gap")
    wide = catalog.materialize_table(marts.wide_mart(fact, gap), f"{m}.wide_mart")
    health = catalog.materialize_table(
        marts.panel_health(views["stage_observations"], as_of), f"{m}.panel_health")
    return {"dim_entities": dim_ent, "dim_indicators": dim_ind, "fact_observations": fact,
            "cohort_gap": gap, "wide_mart": wide, "panel_health": health}


def build_marts_on(spark: SparkSession, landing: str | LandingStore, inputs: PanelInputs,
                   as_of=DEFAULT_AS_OF, fail_on_error: bool = True,
                   layers: Layers = Layers(), lists: dict[str, str] | None = None) -> DataFrame:
    """Full build over the landing data (see ``register_landing``); returns the check report."""
    catalog.publish_layers(spark, layers.all())
    register_landing(spark, landing, layers)
    load_seeds(spark, inputs, layers, lists)
    views = publish_views(spark, layers)
    tables = publish_marts(spark, views, as_of, layers)
    report = quality.check_suite(quality.Relations({**views, **tables}))
    stored = catalog.materialize_table(report, f"{layers.marts}.check_results")
    return raise_for_status(stored) if fail_on_error else stored


def build_marts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                fail_on_error: bool = True, lists: dict[str, str] | None = None) -> DataFrame:
    """Rebuild staging views and marts from the stored landing table and run the checks.

    ``lists`` names metadata lists kept elsewhere, such as CSV files (see ``load_seeds``).
    """
    inputs = PanelInputs(spark, base_dir)
    return build_marts_on(spark, table_path(base_dir, "landing_observations"), inputs, as_of,
                          fail_on_error, lists=lists)


def published_standing(spark: SparkSession, layers: Layers = Layers()) -> DataFrame:
    """Each series' newest observation beside that year's cohort averages, from the published marts."""
    return marts.latest_standing(spark.table(f"{layers.marts}.fact_observations"),
                                 spark.table(f"{layers.marts}.cohort_gap"))


def build_marts_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``build_marts`` returning the check report without raising on failed checks."""
    return build_marts(spark, base_dir, as_of, fail_on_error=False)


def seed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load both metadata lists as typed staging tables; returns their row counts."""
    layers = Layers()
    catalog.publish_layers(spark, layers.all())
    inputs = PanelInputs(spark, base_dir)
    load_seeds(spark, inputs, layers)
    return _row_counts(spark, [f"{layers.staging}.entity_metadata",
                               f"{layers.staging}.indicator_metadata"])


def _row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    parts = [
        spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(n.split(".")[0]).alias("layer"), F.lit(n.split(".")[1]).alias("relation"),
            "n_rows")
        for n in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def materialize_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staging models as views; returns the staged observations view."""
    layers = Layers()
    inputs = PanelInputs(spark, base_dir)
    catalog.publish_layers(spark, layers.all())
    register_landing(spark, table_path(base_dir, "landing_observations"), layers)
    load_seeds(spark, inputs, layers)
    return publish_views(spark, layers)["stage_observations"]


def materialize_marts(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every mart table in full; returns the rebuilt wide mart."""
    layers = Layers()
    inputs = PanelInputs(spark, base_dir)
    catalog.publish_layers(spark, layers.all())
    register_landing(spark, table_path(base_dir, "landing_observations"), layers)
    load_seeds(spark, inputs, layers)
    return publish_marts(spark, publish_views(spark, layers), as_of, layers)["wide_mart"]


def publish_layers(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Place every output in its layer's schema; returns each relation with its row count."""
    layers = Layers()
    build_marts_on(spark, table_path(base_dir, "landing_observations"), PanelInputs(spark, base_dir),
                   as_of, fail_on_error=False, layers=layers)
    names = [f"{layers.raw}.observations"]
    names += [f"{layers.staging}.{n}" for n in ("entity_metadata", "indicator_metadata",
                                                 "stage_observations", "classify_entities",
                                                 "stage_indicators")]
    names += [f"{layers.marts}.{n}" for n in ("dim_entities", "dim_indicators",
                                               "fact_observations", "cohort_gap", "wide_mart",
                                               "panel_health", "check_results")]
    return _row_counts(spark, names)
