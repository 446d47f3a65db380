"""Typed readers for the panel's Parquet tables.

Each table is one Parquet dataset named ``<base_dir>/<name>.parquet``.  Reads
use the declared schema so Parquet column pruning and filter pushdown apply
and no schema inference pass runs over the data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.session import JobTables


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the panel's tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def unique_pages(pages: DataFrame) -> DataFrame:
    """Saved pages read from files, with one row of each page that was saved more than once.

    Such rows are exact copies, so any may stay: here the first by file and place in it.  Only ids are
    compared.  The places of surplus copies are stored first: known to be few, they are sent to the pages,
    whose long bodies would otherwise be shuffled and sorted for the join.
    """
    placed = pages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    repeated = pages.groupBy("fetch_id").count().where("count > 1").select("fetch_id")
    copies = placed.select("fetch_id", "_place").join(repeated, "fetch_id")
    first = copies.groupBy("fetch_id").agg(F.min("_place").alias("_first"))
    surplus = copies.join(first, "fetch_id").where("_place != _first").select("_place")
    surplus = JobTables(pages.sparkSession, "page_copies").write(surplus, "surplus")
    return placed.join(surplus, "_place", "left_anti").select(*pages.columns)


@dataclass(frozen=True)
class PanelInputs:
    """Lazily read inputs of one panel folder; nothing is scanned until used (``pages`` compares page ids at once)."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_observations")

    @property
    def entities(self) -> DataFrame:
        return self.table("entity_metadata")

    @property
    def indicators(self) -> DataFrame:
        return self.table("indicator_metadata")

    @property
    def runs(self) -> DataFrame:
        return self.table("feed_runs")

    @property
    def requests(self) -> DataFrame:
        return self.table("feed_requests")

    @property
    def pages(self) -> DataFrame:
        """Saved pages, each once."""
        return unique_pages(self.table("feed_pages"))


def load_inputs(spark: SparkSession, base_dir: str) -> PanelInputs:
    return PanelInputs(spark, base_dir)
