"""Shared building blocks of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propwise.operators.cleaning import SERVING_COLUMNS, current_listings, serving_listings, with_neighborhood_rank
from propwise.operators.enrichment import cleaned_stage, geocoded_stage, remove_outliers
from propwise.operators.weather import enrich_weather, latest_weather_by_city, weather_observations
from propwise.sources.stages import built_once, settled
from propwise.sources.tables import Tables, table_path

def _inputs(tables_dir: str, *names: str) -> list[str]:
    return [table_path(tables_dir, n) for n in names]


def serving(spark: SparkSession, tables_dir: str, rank: bool = False) -> DataFrame:
    """The serving listing table of ``tables_dir``.

    It is built once for each state of the listings; every dashboard, valuation
    and advisor job then reads that table instead of re-deriving it.
    """
    def build(folder: str) -> None:
        # The parsed rows are stored first so that ranking reads them instead of parsing the raw text several times.
        parsed = settled(serving_listings(Tables(spark, tables_dir).listings, rank=False))
        with_neighborhood_rank(parsed).select(*SERVING_COLUMNS).write.parquet(folder)
    df = spark.read.parquet(built_once(spark, "serving_listings", _inputs(tables_dir, "listings_raw"), build))
    return df if rank else df.drop("neighborhood_rank")


def current_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest record of each property, where it can be served, with its serving values and ``property_id``."""
    newest = current_listings(Tables(spark, tables_dir).listings).select("listing_id", "property_id")
    return serving(spark, tables_dir).join(newest, "listing_id")


def latest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's current weather. It is stored, so its small size is known before listings are joined to it."""
    def build(folder: str) -> None:
        latest_weather_by_city(weather_observations(Tables(spark, tables_dir).weather)).write.parquet(folder)
    return spark.read.parquet(built_once(spark, "latest_weather", _inputs(tables_dir, "weather_raw"), build))


def weather_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return enrich_weather(t.listings, latest_weather(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoded listing stage of ``tables_dir``, built once for each state of its input tables."""
    def build(folder: str) -> None:
        cleaned = settled(cleaned_stage(weather_merged(spark, tables_dir)))
        geocoded_stage(remove_outliers(cleaned), Tables(spark, tables_dir).gazetteer).write.parquet(folder)
    return spark.read.parquet(built_once(spark, "enriched_listings", _inputs(tables_dir, "listings_raw", "weather_raw", "gazetteer"), build))
