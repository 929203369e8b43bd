"""Price history of properties over their scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwise.functions import safe_div


def _joined_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring ``runs`` (valid_from, price, n_scrapes) of equal price within ``keys`` as one each."""
    ordered = Window.partitionBy(*keys).orderBy("valid_from")
    changed = F.lag(F.lit(1)).over(ordered).isNull() | ~F.col("price").eqNullSafe(F.lag("price").over(ordered))
    numbered = runs.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(ordered))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.first("price").alias("price"), F.sum("n_scrapes").alias("n_scrapes")).drop("_run")


def price_history(listings: DataFrame) -> DataFrame:
    """One row per stretch of scrapes in which a property kept its price, numbered by time.

    Records take their place by ``scraped_at``, however late they were stored.
    Of a property's records of one moment the one with the greatest
    ``listing_id`` counts. A null price is a price of its own, and a price that
    returns after another starts a new version. Records without ``property_id``
    have no history. Stretches are found per month first, so a property scraped very often isn't
    sorted in one task as a whole.
    """
    scrapes = (listings.where("property_id is not null and scraped_at is not null")
               .groupBy("property_id", F.col("scraped_at").alias("valid_from"))
               .agg(F.max_by(F.struct("price"), "listing_id").alias("_newest"), F.lit(1).cast("long").alias("n_scrapes"))
               .select("property_id", "valid_from", "_newest.price", "n_scrapes", F.trunc("valid_from", "month").alias("_month")))
    versions = _joined_runs(_joined_runs(scrapes, ["property_id", "_month"]), ["property_id"])
    ordered = Window.partitionBy("property_id").orderBy("valid_from")
    return versions.select("property_id", F.row_number().over(ordered).alias("version"), "price", "valid_from",
                           F.lead("valid_from").over(ordered).alias("valid_to"), "n_scrapes",
                           safe_div(F.col("price"), F.lag("price").over(ordered)).alias("price_ratio"))
