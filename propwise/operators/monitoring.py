"""Reports that tell where the serving data is old, thin or moving."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwise.functions import AS_OF, norm, safe_div
from propwise.operators.quantiles import with_running_total

MAX_AGE_DAYS = 90


def _position() -> Column:
    return (F.col("_before") + 1).cast("int").alias("position")


def listing_ages(current: DataFrame, as_of: _dt.date = AS_OF, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Current listings with their normalized city, whole days since their scrape, and whether that is more than ``max_age_days`` ago."""
    now = F.lit(_dt.datetime.combine(as_of, _dt.time())).cast("timestamp_ntz")
    seconds = F.expr("timestampdiff(SECOND, scraped_at, _now)")
    return (current.withColumn("_now", now)
            .select(norm("city").alias("city"), "property_id", "listing_id", "url", "scraped_at", F.floor(seconds / 86400).cast("int").alias("age_days"),
                    (F.col("scraped_at") < F.col("_now") - F.expr(f"interval {max_age_days} days")).alias("stale")))


def stale_listings(ages: DataFrame) -> DataFrame:
    """The stale listings, numbered per city from the oldest; ties by ``property_id``. Null cities are numbered together."""
    stale = ages.where("stale").withColumn("_place", F.coalesce(F.concat(F.lit("="), "city"), F.lit("")))
    return (with_running_total(stale, ["_place"], ["scraped_at", "property_id"], F.lit(1))
            .select("city", _position(), "property_id", "listing_id", "url", "scraped_at", "age_days"))


def price_momentum(trend: DataFrame) -> DataFrame:
    """Change of each neighborhood's yearly median against the year before, numbered per year from the greatest rise.

    Years without a year before have no row. Ties are ordered by city and neighborhood, unknown changes come last.
    """
    before = trend.select("city", "neighborhood", (F.col("year") + 1).alias("year"), F.col("median_ppsf").alias("previous_ppsf"))
    changed = (trend.join(before, ["city", "neighborhood", "year"])
               .withColumn("change_ratio", safe_div(F.col("median_ppsf"), F.col("previous_ppsf"))))
    order = [F.desc_nulls_last("change_ratio"), F.asc("city"), F.asc("neighborhood")]
    return (with_running_total(changed, ["year"], order, F.lit(1))
            .select("year", _position(), "city", "neighborhood", "median_ppsf", "previous_ppsf", "change_ratio"))


def _few_amenities() -> Column:
    return 2 * F.col("weight_sum") < 10


def amenity_gaps(scores: DataFrame, locations: DataFrame, serving: DataFrame) -> DataFrame:
    """Geocoded neighborhoods with too few points of interest for a score of their own, with their place and number of listings."""
    counts = serving.groupBy(norm("city").alias("city"), norm("neighborhood").alias("neighborhood")).agg(F.count(F.lit(1)).alias("n_listings"))
    return (scores.where(_few_amenities()).join(locations.select("city", "neighborhood", "latitude", "longitude"), ["city", "neighborhood"])
            .join(counts, ["city", "neighborhood"], "left")
            .select("city", "neighborhood", "latitude", "longitude", "n_pois", "weight_sum", "amenity_score", F.coalesce("n_listings", F.lit(0)).alias("n_listings")))


def request_coverage(context: DataFrame, feed_cities: DataFrame, scores: DataFrame) -> DataFrame:
    """Per city, how many requests can't be valued or are valued with a default crime or amenity score.

    ``context`` are requests with their ``neighborhood_rank``; ``feed_cities`` (city) have crime news.
    """
    served = scores.where(~_few_amenities()).select("city", "neighborhood", F.lit(True).alias("_amenities"))
    asked = (context.select(norm("city").alias("city"), norm("neighborhood").alias("neighborhood"), F.col("neighborhood_rank").isNull().alias("_unvalued"))
             .join(feed_cities.select("city", F.lit(True).alias("_news")), "city", "left").join(served, ["city", "neighborhood"], "left"))
    crime, amenity = F.col("_news").isNull(), F.col("_amenities").isNull()
    n = F.count(F.lit(1))
    return asked.groupBy("city").agg(
        n.alias("n_requests"), F.count_if("_unvalued").alias("n_unvalued"), F.count_if(crime).alias("n_crime_fallback"),
        F.count_if(amenity).alias("n_amenity_fallback"), (F.count_if("_unvalued") / n).alias("unvalued_share"),
        (F.count_if(crime | amenity) / n).alias("fallback_share"))


def market_balance(listings: DataFrame, current: DataFrame, requests: DataFrame) -> DataFrame:
    """Properties on the market and valuation requests per neighborhood and month.

    A property is on the market from the month of its first scrape to that of its
    last, at the place of its ``current`` record. Properties with equal places and
    months are counted before they are spread over the months between.
    """
    def month(time: str | Column) -> Column:
        return F.trunc(F.to_date(time), "month")
    keys = ["city", "neighborhood", "month"]
    placed = "city is not null and neighborhood is not null"
    spans = (listings.where("property_id is not null").groupBy("property_id")
             .agg(month(F.min("scraped_at")).alias("_first"), month(F.max("scraped_at")).alias("_last")))
    homes = current.select("property_id", norm("city").alias("city"), norm("neighborhood").alias("neighborhood")).where(placed)
    alike = homes.join(spans, "property_id").groupBy("city", "neighborhood", "_first", "_last").agg(F.count(F.lit(1)).alias("_n"))
    listed = (alike.withColumn("month", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))))
              .groupBy(*keys).agg(F.sum("_n").alias("n_listed"), F.sum(F.when(F.col("month") == F.col("_first"), F.col("_n"))).alias("n_new")))
    asked = (requests.select(norm("city").alias("city"), norm("neighborhood").alias("neighborhood"), month("requested_at").alias("month"))
             .where(placed).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_requests")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_listed", "n_new", "n_requests")]
    return (listed.join(asked, keys, "full").select(*keys, *counts)
            .withColumn("requests_per_listing", safe_div(F.col("n_requests"), F.col("n_listed"))))
