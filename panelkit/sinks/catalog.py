"""Publishing models into layered schemas: raw, staging and marts.

Staging models are views (always current); marts are tables rebuilt in full
on every run.  Layer names are arguments; by default each output goes to the
schema of its layer, created when missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("raw", "staging", "marts")

KEPT_BUILDS = 2
# Folders of the tables built by this process, oldest first, by the table's location.
_BUILDS: dict[str, list[str]] = {}


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_layers(spark: SparkSession, layers=LAYERS) -> list[str]:
    """Create the layer schemas that are missing; returns their names."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer.strip())}")
    return [layer.strip() for layer in layers]


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_external(spark: SparkSession, name: str, path: str, schema_ddl: str,
                      partitioned_by: str | None = None, partitions: dict[str, str] | None = None) -> None:
    """Point catalog table ``name`` at Parquet data in ``path`` without copying it.

    ``partitions`` gives the folder of each value of ``partitioned_by``.

    An existing entry for the name is replaced only when it is external (the
    catalog entry goes; the files stay).
    """
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Type'").collect()
        if kind and kind[0]["data_type"].upper() != "EXTERNAL":
            raise ValueError(f"{name} exists as a managed table; not replacing it")
        spark.sql(f"DROP TABLE {_quote(name)}")
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE {_quote(name)} ({schema_ddl}) USING parquet{part} LOCATION '{path}'"
    )
    if partitions:
        added = (f"PARTITION ({partitioned_by} = {_text(value)}) LOCATION {_text(folder)}" for value, folder in partitions.items())
        spark.sql(f"ALTER TABLE {_quote(name)} ADD {' '.join(added)}")


def materialize_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Publish ``select_sql`` as a view, so readers always see current data."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {select_sql}")
    return spark.table(name)


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``schema.table`` keeps its files: under its schema's location."""
    schema, table = name.split(".")
    root = spark.catalog.getDatabase(schema).locationUri
    return f"{root.rstrip('/')}/{table}"


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Rebuild table ``name`` in full from ``df``, replacing previous contents.

    Each rebuild is written to a new folder under the table's location, and the
    catalog entry is pointed at it when it is complete: a failed rebuild leaves
    the previous table readable.  Of the builds that this process made, the current
    one and the one before it stay, so that readers of the latter can finish.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    register_external(spark, name, path, schema_ddl(df.schema))
    builds = _BUILDS.setdefault(table_location(spark, name), [])
    builds.append(path)
    while len(builds) > KEPT_BUILDS:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(builds.pop(0))
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.table(name)
