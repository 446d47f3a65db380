"""Rolling monthly facility reports up to yearly values per entity.

Reports have ``report_id, facility, entity_code, measure, reported_on, value`` (a DOUBLE).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import schemas

PREFIX = "HF."
NEEDED = ["facility", "entity_code", "measure", "reported_on", "value"]


def usable() -> Column:
    """Whether a report is complete and its value a finite number."""
    complete = F.lit(True)
    for name in NEEDED:
        complete = complete & F.col(name).isNotNull()
    return F.coalesce(complete & ~F.isnan("value") & (F.abs("value") < F.lit(float("inf"))), F.lit(False))


def yearly_totals(reports: DataFrame, landed_at: Column) -> DataFrame:
    """Landing rows with the sum of each entity's reports per measure and calendar year.

    Of several reports by one facility on one measure and month only the latest, by ``report_id``, counts.  Sums are
    decimal, so they do not depend on the order of the rows.
    """
    month = [F.year("reported_on").alias("year"), F.month("reported_on").alias("month")]
    latest = reports.where(usable()).groupBy("facility", "entity_code", "measure", *month).agg(F.max(F.struct("report_id", "value")).alias("r"))
    totals = latest.groupBy("entity_code", F.concat(F.lit(PREFIX), "measure").alias("indicator_code"), "year").agg(
        F.sum(F.col("r.value").cast("decimal(38,18)")).cast("decimal(38,18)").alias("value"))
    empty = [F.lit(None).cast(schemas.LANDING[c].dataType).alias(c) for c in schemas.PAYLOAD if c != "value"]
    return totals.select("*", *empty, landed_at.alias("loaded_at")).select(*schemas.LANDING_COLUMNS)
