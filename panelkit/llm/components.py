"""Connected components of a link table, with every step a distributed join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import JobTables


def connected_components(links: DataFrame, tables: JobTables, name: str) -> DataFrame:
    """The smallest id reachable from every id in ``links(a, b)``: ``id, root``, linked ids only.

    Alternates two steps until nothing changes: every id hands its larger neighbours to its smallest
    one, then its smaller neighbours.  Links stay as many as ids, and a hub's neighbours are only
    ever reduced to their minimum, never gathered.
    """
    pairs = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, step, last = tables.write(links, f"{name}_0"), 0, None
    while True:
        both = links.select(F.explode(F.array(pairs(F.col("a"), F.col("b")), pairs(F.col("b"), F.col("a")))).alias("p")).select("p.*")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Each id is now linked to smaller ones only: hand those to the smallest.
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        smaller = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        step += 1
        links = tables.write(smaller.distinct(), f"{name}_{step}")
        tables.drop(f"{name}_{step - 1}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        last = state
