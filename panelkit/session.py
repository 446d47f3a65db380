"""Session helpers: sensible defaults and the shared scratch location."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings the library relies on: UTC clock, adaptive execution (runtime
# broadcast decisions from measured sizes, partition coalescing and skew-join
# splitting) and ANSI arithmetic so that decimal overflow raises.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # JSON objects that repeat a member are valid; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "panelkit",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings the operators assume to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job workspaces, as a URI or path.

    Read from ``spark.checkpoint.dir``.  On one machine the session's warehouse
    folder serves when that is unset; on a cluster the setting is required,
    because a machine-local folder would hide files from the other machines.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if location:
        return location
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(
            f"set spark.checkpoint.dir to a folder that every machine of {master} can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory set by the cluster."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    location = os.path.join(shared_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(location)
    return location


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared directory for one job run."""
    return os.path.join(shared_dir(spark), "panelkit_jobs", f"{label}-{uuid.uuid4().hex[:12]}")


BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
LONG_ROWS = 128


@contextmanager
def settings(session: SparkSession, wanted: dict[str, str]):
    """Jobs that run meanwhile use the ``wanted`` settings of the session."""
    before = {key: session.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            session.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            session.conf.unset(key) if value is None else session.conf.set(key, value)


@contextmanager
def long_rows(*sessions: SparkSession):
    """Jobs that run meanwhile decode few Parquet rows at a time.

    Each task holds a whole batch of rows in memory.  With the usual 4,096, saved pages of tens of kilobytes take
    hundreds of megabytes a task.
    """
    before = [(s, s.conf.get(BATCH_ROWS)) for s in sessions]
    try:
        for session in sessions:
            session.conf.set(BATCH_ROWS, LONG_ROWS)
        yield
    finally:
        for session, rows in before:
            session.conf.set(BATCH_ROWS, rows)


class JobTables:
    """Parquet tables that one job writes for itself in the shared folder.

    Writing a result and reading it back cuts its lineage, survives lost
    executors and gives the planner its real size.  The folder is new for each
    job; a table goes when ``drop`` is called, the rest when the session's JVM ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_workspace(spark, label)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name`` of this job and return the stored rows."""
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def write_long(self, df: DataFrame, name: str) -> DataFrame:
        """``write`` for rows made from long texts (see ``long_rows``)."""
        with long_rows(self.spark, df.sparkSession):
            return self.write(df, name)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Remove tables of this job that nothing reads any more."""
        for name in names:
            self._fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name)), True)
