"""Listings most like a requested property, found without pairing it with its whole neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwise.functions import norm
from propwise.operators.quantiles import with_running_total
from propwise.sources.stages import settled

KEYS = ["_city", "_neighborhood", "_type"]
SHOWN = ["listing_id", "property_id", "beds", "baths", "size_sqft", "price", "price_per_sqft"]


def _keyed(df: DataFrame) -> DataFrame:
    """``df`` with its matching keys; rows that lack one or a size match nothing and are left out."""
    keyed = df.withColumns({"_city": norm("city"), "_neighborhood": norm("neighborhood"), "_type": F.lower("type"),
                            "_size": F.col("size_sqft").cast("double")})
    return keyed.dropna(subset=[*KEYS, "_size"])


def comparable_listings(requests: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listings of each request's city, neighborhood and type that are nearest in size; ties by ``listing_id``.

    Only the first ``k`` listings of a size can be among a request's, and only
    the ``k`` next sizes on either side. So the different sizes are numbered in
    order, and each requested size is joined to the 2·k numbers around its own.
    Requests of the same size share that work.
    """
    first = Window.partitionBy(*KEYS, "_size").orderBy("listing_id")
    listed = _keyed(listings).withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= k)
    sizes = listed.groupBy(*KEYS, "_size").agg(F.collect_list(F.struct(*SHOWN)).alias("_listings"))
    asked = _keyed(requests)
    points = asked.select(*KEYS, "_size").distinct()
    both = (sizes.withColumn("_listed", F.lit(1)).unionByName(points.withColumn("_listed", F.lit(0)), allowMissingColumns=True))
    numbered = settled(with_running_total(both, KEYS, ["_size", F.desc("_listed")], F.col("_listed")))
    around = (numbered.where("_listed = 0").withColumnRenamed("_size", "_asked")
              .select(*KEYS, "_asked", F.explode(F.sequence(F.greatest(F.col("_before") - k, F.lit(0)), F.col("_before") + k - 1)).alias("_before")))
    near = (around.join(numbered.where("_listed = 1").select(*KEYS, "_before", "_listings"), [*KEYS, "_before"])
            .select(*KEYS, "_asked", F.explode("_listings").alias("_l")))
    nearest = Window.partitionBy(*KEYS, "_asked").orderBy(F.abs(F.col("_l.size_sqft") - F.col("_asked")), "_l.listing_id")
    best = near.withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= k).withColumnRenamed("_asked", "_size")
    return asked.join(best, [*KEYS, "_size"]).select("request_id", "position", "_l.*")
