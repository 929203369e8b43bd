"""Monitoring jobs: stale listings, rising neighborhoods, gaps of amenities and of valuations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators import geo, monitoring, price_index, projections
from propwise.operators.crime import news_cities
from propwise.plans import enrichment, listings, market, valuation
from propwise.plans.common import serving
from propwise.sources.stages import read_stage, settled, write_stage
from propwise.sources.tables import Tables
from propwise.sources.workspace import new_run_dir


def stale_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stale listings in order of age and, as ``freshness``, the numbers of current and of stale listings per city."""
    out = out_dir or new_run_dir(spark, "stale_listings")
    ages = settled(monitoring.listing_ages(listings.current_listings(spark, tables_dir)))
    write_stage(ages.groupBy("city").agg(F.count(F.lit(1)).alias("n_current"), F.count_if("stale").alias("n_stale")), os.path.join(out, "freshness"))
    write_stage(monitoring.stale_listings(ages), os.path.join(out, "stale_listings"))
    return read_stage(spark, os.path.join(out, "stale_listings"))


def neighborhood_price_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.price_momentum(settled(market.yearly_price_trend(spark, tables_dir)))


def amenity_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.amenity_gaps(valuation.amenity_scores(spark, tables_dir), geo.best_locations(Tables(spark, tables_dir).gazetteer), serving(spark, tables_dir))


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    context = t.requests.join(valuation.valuation_context(spark, tables_dir).select("request_id", "neighborhood_rank"), "request_id")
    return monitoring.request_coverage(context, news_cities(t.news), valuation.amenity_scores(spark, tables_dir))


def market_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitoring.market_balance(t.listings, listings.current_listings(spark, tables_dir), t.requests)


def price_projections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projections from the serving rows that aren't outliers."""
    kept = enrichment.iqr_outlier_filter(spark, tables_dir).select("listing_id")
    return projections.price_projections(settled(serving(spark, tables_dir).join(kept, "listing_id")
                                                 .select("city", "neighborhood", "date", "price_per_sqft")))


def city_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index.city_price_index(Tables(spark, tables_dir).listings)
