"""Enrichment jobs: weather, geocoding, outliers, the staged pipeline and the serving refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import norm
from propwise.operators import enrichment, geo, outliers, weather
from propwise.operators.cleaning import SERVING_COLUMNS, serve_rows, with_neighborhood_rank
from propwise.plans.common import enriched, latest_weather, weather_merged
from propwise.sources.stages import read_stage, write_stage
from propwise.sources.tables import Tables
from propwise.sources.workspace import new_run_dir


def weather_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed usable observations; unusable payloads are written to a quarantine table."""
    raw = Tables(spark, tables_dir).weather
    out = out_dir or new_run_dir(spark, "weather_observations")
    write_stage(weather.weather_quarantine(raw), os.path.join(out, "weather_quarantine"))
    return weather.weather_observations(raw)


def latest_weather_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_weather(spark, tables_dir)


def enrich_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_merged(spark, tables_dir).select("listing_id", "city", "temperature", "humidity", "weather")


def humid_listings(spark: SparkSession, tables_dir: str, threshold: float = 60.0) -> DataFrame:
    m = weather_merged(spark, tables_dir)
    return m.where(F.col("humidity") > threshold).select("listing_id", "city", "humidity")


def temperature_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.temperature_categories(weather.weather_observations(Tables(spark, tables_dir).weather))


def weather_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cities = (t.listings.select(norm("city").alias("city"))
              .unionByName(t.weather.select(norm("city").alias("city")))
              .where(F.col("city").isNotNull()).distinct())
    return weather.weather_labels(cities, latest_weather(spark, tables_dir))


def geocode_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo.geocode_locations(t.listings, t.gazetteer)


def iqr_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.iqr_outlier_filter(Tables(spark, tables_dir).listings)


def approx_outlier_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.outlier_bounds(Tables(spark, tables_dir).listings, exact=False)


def run_enrichment(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the four stages; each is read back before the next is built.

    Stages: weather-merged, cleaned, outlier-free, and geocoded (partitioned
    by city). Reading each written stage back cuts the lineage, so a lost
    executor recomputes from the last stage, not from the raw tables.
    """
    t = Tables(spark, tables_dir)
    paths = {k: os.path.join(out_dir, k) for k in ("merged", "cleaned", "outlier_free", "geocoded")}
    write_stage(weather_merged(spark, tables_dir), paths["merged"])
    merged = read_stage(spark, paths["merged"])
    write_stage(enrichment.cleaned_stage(merged), paths["cleaned"])
    cleaned = read_stage(spark, paths["cleaned"])
    write_stage(enrichment.remove_outliers(cleaned), paths["outlier_free"])
    free = read_stage(spark, paths["outlier_free"])
    write_stage(enrichment.geocoded_stage(free, t.gazetteer), paths["geocoded"], partition_by=["city"])
    return paths


def enrich_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the staged enrichment and return the geocoded stage."""
    out = out_dir or new_run_dir(spark, "enrich_listings")
    paths = run_enrichment(spark, tables_dir, out)
    return read_stage(spark, paths["geocoded"]).select(*enrichment.ENRICHED_COLUMNS)


REFRESH_EXTRA = ["temperature", "humidity", "weather", "latitude", "longitude"]


def serving_from_enriched(geocoded: DataFrame) -> DataFrame:
    base = geocoded.withColumn("size_sqft", F.col("size"))
    served = serve_rows(base, extra=REFRESH_EXTRA)
    return with_neighborhood_rank(served).select(*SERVING_COLUMNS, *REFRESH_EXTRA)


def refresh_serving_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw listings through every stage to the serving table.

    All stages are written first; the serving table is published only after
    they all succeed, and a rerun writes a complete new set of tables.
    """
    out = out_dir or new_run_dir(spark, "refresh_serving")
    paths = run_enrichment(spark, tables_dir, os.path.join(out, "stages"))
    serving_path = os.path.join(out, "serving_listings")
    write_stage(serving_from_enriched(read_stage(spark, paths["geocoded"])), serving_path)
    return read_stage(spark, serving_path)


def split_land_residential(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.split_land_residential(enriched(spark, tables_dir))


def residential_sqft_per_bed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.residential_sqft_per_bed(enriched(spark, tables_dir))


def land_plots_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    from propwise.operators.quantiles import ordered_positions
    land = enriched(spark, tables_dir).where(enrichment.is_land(F.col("type")))
    land = land.select("listing_id", "price", "size", "price_per_sqft")
    return ordered_positions(land, "price_per_sqft", "listing_id", "position").select(
        "position", "listing_id", "price", "size", "price_per_sqft")


def price_by_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment.price_by_bedrooms(enriched(spark, tables_dir))
