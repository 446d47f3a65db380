"""Joining rows to their group's summary when one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group counts as heavy from this share of all rows on, so that there are at most
# 1 / HEAVY_SHARE heavy groups however large the data: few enough to broadcast.
HEAVY_SHARE = 0.001


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str) -> DataFrame:
    """Left join of ``rows`` to ``groups`` on the string column ``key``, safe for heavy groups.

    ``groups`` has one row per key with its number of rows in ``size``; it is read
    twice, so pass a stored table.  Heavy groups are broadcast.  Their rows pass the
    shuffle join under a key of their own (from ``spread``, a column with many
    values), which deals them out evenly and matches nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = groups.where(F.col(size) >= F.lit(HEAVY_SHARE * total))
    light = groups.where(F.col(size) < F.lit(HEAVY_SHARE * total))
    values = [c for c in groups.columns if c != key]
    heavy = heavy.select(F.col(key).alias("_hk"), F.struct(*values).alias("_heavy"))
    light = light.select(F.col(key).alias("_lk"), F.struct(*values).alias("_light"))
    own = F.when(F.col("_hk").isNull(), F.col(key)).otherwise(F.concat(F.lit("own:"), F.hash(spread).cast("string")))
    joined = (rows.join(F.broadcast(heavy), F.col(key) == F.col("_hk"), "left")
              .withColumn("_own", own)
              .join(light, F.col("_own") == F.col("_lk"), "left"))
    found = F.coalesce("_heavy", "_light")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *[found[c].alias(c) for c in values])
