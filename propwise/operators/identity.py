"""Which listing records show the same property, by property id or by page.

Records, property ids and pages form a graph that can have long chains. Its
connected components are found by repeatedly tying every record to the smallest
one near it, so each step is a grouped minimum and a join, whatever a
component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.sources.stages import settled


def _lowest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``low``, the smallest record tied to ``a``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected(links: DataFrame) -> DataFrame:
    """(record, root) for all records in ``links`` (a, b): the smallest record that links lead to, directly or not."""
    links, before = settled(links.where("a > b").distinct()), None
    while True:
        # First the greater neighbours of each record are tied to its smallest one, then all smaller ones.
        both = links.union(links.select("b", "a"))
        upper = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lower = _lowest(upper)
        links = settled(lower.select("a", F.col("low").alias("b")).union(lower.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("record"), F.col("b").alias("root"))
        before = state


def identify_properties(listings: DataFrame) -> DataFrame:
    """Per record its property's smallest ``listing_id``, and the property's numbers of records and of distinct ids.

    Records with equal ``property_id``, or equal ``url`` up to its first ``?``, show
    one property, and so do records that others connect. Null and empty texts connect nothing.
    """
    page = F.substring_index("url", "?", 1)
    records = settled(listings.select("listing_id", F.when(F.col("property_id") != "", F.col("property_id")).alias("property"), F.when(page != "", page).alias("page")))
    links = None
    for key in ("property", "page"):
        known = records.where(F.col(key).isNotNull())
        first = known.groupBy(key).agg(F.min("listing_id").alias("b"))
        tied = known.join(first, key).select(F.col("listing_id").alias("a"), "b")
        links = tied if links is None else links.union(tied)
    roots = connected(links)
    keyed = settled(records.join(roots, records["listing_id"] == roots["record"], "left")
                    .select("listing_id", F.coalesce("root", "listing_id").alias("property_key"), "property"))
    # Counted by id first, so that a property with very many records is summed up before it is shuffled.
    sizes = (keyed.groupBy("property_key", "property").agg(F.count(F.lit(1)).alias("n")).groupBy("property_key")
             .agg(F.sum("n").alias("n_records"), F.count("property").alias("n_property_ids")))
    return keyed.join(sizes, "property_key").select("listing_id", "property_key", "n_records", "n_property_ids")
