"""The landing table as a versioned Parquet store partitioned by indicator.

Plain Parquet has no MERGE, and overwriting files that a reader or the same plan reads fails.  An
upsert therefore writes the merged rows of the indicators it touches to a folder of its own, a new
version, and checks the landing key there.  Only then does a pointer, a small table that names the
version of every indicator, come to include it:

    <path>/rows/version=<id>/indicator_code=<code>/   rows, written once
    <path>/current/<number>/                          the pointer; the highest complete one counts

Readers follow the pointer, so a crash or a failed check at any point leaves the old table, and
untouched indicators are never rewritten.  One writer at a time is assumed.

Every row keeps the stamp of the record that set it (``schemas.STAMP``), so that a later batch merges
into the current table without looking at earlier feeds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators import upsert as up
from panelkit.operators.quality import CheckFailed, check_primary_key
from panelkit.session import settings
from panelkit.sinks import catalog

PARTITION = "indicator_code"
POINTER = "folder string, version string"
# Parquet keeps statistics of such times, but not of those in Spark's default form.
TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _on(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _on(spark, path)
    return bool(fs.exists(folder))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _on(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []


def null_keys(written: DataFrame) -> DataFrame:
    """Rows of written partitions with a NULL in the landing key or ``loaded_at``.

    The partition column is tested apart: it is no part of the files, and a condition that also names it would
    keep their statistics from ruling them out unread.
    """
    stored = [c for c in (*schemas.KEY, "loaded_at") if c != PARTITION]
    return written.where(" OR ".join(f"{c} IS NULL" for c in stored)).unionByName(written.where(f"{PARTITION} IS NULL"))


class LandingStore:
    """A landing table at ``path``: create, read and upsert."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._superseded: list[str] = []
        self._written: set[str] = set()
        self._names: set[str] = set()

    def _pointer(self) -> tuple[int, dict[str, str]]:
        """Number of the current pointer and the version of each partition folder; (0, {}) without a table."""
        root = os.path.join(self.path, "current")
        complete = [int(n) for n in folder_names(self.spark, root) if path_exists(self.spark, os.path.join(root, n, "_SUCCESS"))]
        if not complete:
            return 0, {}
        # One row per indicator.
        rows = self.spark.read.schema(POINTER).parquet(os.path.join(root, str(max(complete)))).collect()
        return max(complete), {r["folder"]: r["version"] for r in rows}

    def _folder(self, folder: str, version: str) -> str:
        return os.path.join(self.path, "rows", f"version={version}", folder)

    def exists(self) -> bool:
        return self._pointer()[0] > 0

    def init(self, seed: DataFrame | None = None) -> LandingStore:
        """Create the table if absent, from ``seed`` rows or empty; never touches existing rows.

        Seed rows that break the landing key raise ``CheckFailed``, and no table comes to be.
        """
        if not self.exists():
            self.replace_partitions(self.spark.createDataFrame([], schemas.LANDING) if seed is None else seed)
        return self

    def read_stored(self, indicators: DataFrame | None = None) -> DataFrame:
        """The rows with their stamps; of the given indicators only, whose partitions are then all that is scanned."""
        folders = [self._folder(*entry) for entry in self._pointer()[1].items()]
        if not folders:
            return self.spark.createDataFrame([], schemas.STORED_LANDING)
        rows = self.spark.read.schema(schemas.STORED_LANDING).option("basePath", os.path.join(self.path, "rows")).parquet(*folders)
        if indicators is not None:
            rows = rows.join(indicators.select(PARTITION).distinct(), PARTITION, "left_semi")
        return rows.select(*schemas.STORED_LANDING.fieldNames())

    def read(self) -> DataFrame:
        return self.read_stored().select(*schemas.LANDING_COLUMNS)

    def replace_partitions(self, rows: DataFrame, unique_by_construction: bool = False, touched: DataFrame | None = None) -> None:
        """Make ``rows`` the content of the partitions that they fall into.

        With ``unique_by_construction`` (rows grouped by the key) only the NULL checks run, which Parquet
        answers from its statistics; otherwise the full key check must pass.  Indicators in ``touched``
        that have no rows any more leave the table.
        """
        version = uuid.uuid4().hex
        target = self._folder("", version)
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.STAMP.fields if f.name not in rows.columns]
        # REBALANCE clusters rows by indicator so each partition gets few files,
        # while adaptive execution splits a hot indicator over several tasks.
        clustered = rows.select("*", *missing).select(*schemas.STORED_LANDING.fieldNames()).hint("rebalance", PARTITION)
        with settings(clustered.sparkSession, TIMES):
            clustered.write.partitionBy(PARTITION).parquet(target)
        written = self.spark.read.schema(schemas.STORED_LANDING).parquet(target)
        bad = null_keys(written) if unique_by_construction else check_primary_key(written)
        if bad.limit(1).count():
            raise CheckFailed(f"landing key check failed on the rows in {target}")
        folders = {n: version for n in folder_names(self.spark, target) if "=" in n}
        self._written |= {self._folder(*entry) for entry in folders.items()}
        number, before = self._pointer()
        gone = self._emptied(touched, folders) if touched is not None else set()
        after = {f: v for f, v in before.items() if f not in gone} | folders
        self.spark.createDataFrame(list(after.items()), POINTER).coalesce(1).write.parquet(
            os.path.join(self.path, "current", str(number + 1)))
        for name in self._names:
            self.register(name)
        self._clean({self._folder(f, v) for f, v in before.items() if after.get(f) != v})

    def _emptied(self, touched: DataFrame, folders: dict[str, str]) -> set[str]:
        """Partition folders of touched indicators (at most those of one batch) that have no new version."""
        escape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        named = {f"{PARTITION}={escape(r[PARTITION])}" for r in touched.select(PARTITION).distinct().collect() if r[PARTITION] is not None}
        return named - folders.keys()

    def _clean(self, superseded: set[str]) -> None:
        """Remove what this object wrote and both the current and the previous pointer have left behind.

        Readers of the previous table can finish.  What earlier jobs wrote stays.
        """
        for folder in self._superseded:
            fs, path = _on(self.spark, folder)
            fs.delete(path, True)
        self._superseded = sorted(superseded & self._written)
        self._written -= superseded

    def upsert(self, batch: DataFrame, runs: DataFrame, seed: DataFrame | None = None) -> None:
        """Merge ``batch`` (feed records with arrival columns) into the rows of the indicators it has records of.

        A table that does not exist yet is created from all ``seed`` rows, if given, merged with the batch.
        """
        current = self.read_stored(batch) if seed is None or self.exists() else seed
        self.replace_partitions(up.upsert(current, batch, runs), unique_by_construction=True)

    def register(self, name: str) -> None:
        """Point catalog table ``name`` at the current rows without copying them, now and after each of this object's writes."""
        self._names.add(name)
        unescape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        partitions = {unescape(f.partition("=")[2]): self._folder(f, v) for f, v in self._pointer()[1].items()}
        catalog.register_external(self.spark, name, os.path.join(self.path, "rows"), catalog.schema_ddl(schemas.LANDING), PARTITION, partitions)
