"""Declared schemas of the panel's tables.

Inputs are always read with these schemas, never inferred, so that a drifted
file fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(38, 18)

KEY = ["entity_code", "indicator_code", "year"]
SERIES = ["entity_code", "indicator_code"]

FEED_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])

FEED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("entity_codes", T.ArrayType(T.StringType())),
    T.StructField("date_from", T.IntegerType()),
    T.StructField("date_to", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANDING = T.StructType([
    T.StructField("entity_code", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("unit", T.StringType()),
    T.StructField("obs_status", T.StringType()),
    T.StructField("decimal_places", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])
LANDING_COLUMNS = [f.name for f in LANDING.fields]
PAYLOAD = ["value", "unit", "obs_status", "decimal_places"]

# Where a stored row came from: NULL for rows that no run delivered.  Stamps are compared in this order.
STAMP = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
])
STORED_LANDING = T.StructType([*LANDING.fields, *STAMP.fields])

ENTITY_METADATA = T.StructType([
    T.StructField("entity_code", T.StringType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("is_focus", T.BooleanType()),
    T.StructField("is_benchmark", T.BooleanType()),
    T.StructField("region", T.StringType()),
    T.StructField("capital", T.StringType()),
])

INDICATOR_METADATA = T.StructType([
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("is_higher_better", T.BooleanType()),
])

PLANNED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("entity_codes", T.ArrayType(T.StringType())),
])

SERVICE_PAGES = T.StructType([
    T.StructField("entity_key", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "feed_runs": FEED_RUNS,
    "feed_requests": FEED_REQUESTS,
    "feed_pages": FEED_PAGES,
    "landing_observations": LANDING,
    "entity_metadata": ENTITY_METADATA,
    "indicator_metadata": INDICATOR_METADATA,
    "planned_requests": PLANNED_REQUESTS,
    "service_pages": SERVICE_PAGES,
}
