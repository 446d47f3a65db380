"""panelkit: Spark-native analytics for entity x indicator x year panels.

The library ingests a paged JSON feed of yearly indicator values, merges it
idempotently into a landing table, builds a star schema (staging views,
dimensions, a fact table and marts), compares a focus cohort with a benchmark
cohort over time, and reports data quality, coverage and freshness.

Every operator is a function from DataFrames to a DataFrame, so plans stay
declarative and Catalyst is free to push filters, prune columns and choose
join strategies.  Jobs that read and write storage live in ``plans``,
``sinks`` and ``streaming``.
"""

__version__ = "0.1.0"
