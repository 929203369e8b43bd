"""Dashboard jobs: neighborhood statistics, rankings, trends and chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import size_mid
from propwise.operators import charts, market, profile
from propwise.operators.enrichment import is_land
from propwise.operators.outliers import PASSES, iqr_passes, with_outlier_columns
from propwise.plans.common import serving, weather_merged
from propwise.sources.stages import settled
from propwise.sources.tables import Tables


def neighborhood_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.neighborhood_stats(serving(spark, tables_dir))


def neighborhood_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.neighborhood_roi(market.neighborhood_stats(serving(spark, tables_dir)))


def best_investments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten neighborhoods with the highest investment score across all cities."""
    stats = market.neighborhood_stats(serving(spark, tables_dir))
    return market.best_investments(market.neighborhood_roi(stats))


def most_expensive_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.neighborhoods_by_price(market.neighborhood_stats(serving(spark, tables_dir)), highest=True)


def most_affordable_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.neighborhoods_by_price(market.neighborhood_stats(serving(spark, tables_dir)), highest=False)


def city_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.city_price_summary(serving(spark, tables_dir))


def typical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.typical_features(serving(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_cities(serving(spark, tables_dir))


def yearly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.yearly_price_trend(serving(spark, tables_dir))


def supported_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.supported_neighborhoods(serving(spark, tables_dir))


def price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_box_stats(serving(spark, tables_dir))


def metric_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.metric_pair_summary(serving(spark, tables_dir))


def _chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of all listings, and price per sqft of the land plots that aren't outliers."""
    listings = Tables(spark, tables_dir).listings
    sizes = listings.select(F.lit("size_sqft").alias("series"), size_mid("size").alias("v"))
    kept, _ = iqr_passes(settled(with_outlier_columns(listings).select("type", *PASSES)))
    land = (kept.where(is_land(F.col("type")))
            .select(F.lit("land_price_per_sqft").alias("series"), F.col("price_per_sqft").alias("v")))
    return sizes.unionByName(land)


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.histograms(_chart_series(spark, tables_dir))


def density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.density_curves(_chart_series(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(weather_merged(spark, tables_dir))


def approx_profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(weather_merged(spark, tables_dir), exact=False)


def quality_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit table (listing, rule) and return it; no listing is removed."""
    import os
    from propwise.sources.stages import read_stage, write_stage
    from propwise.sources.workspace import new_run_dir
    out = out_dir or new_run_dir(spark, "quality_audit")
    path = os.path.join(out, "quality_audit")
    write_stage(profile.quality_audit(weather_merged(spark, tables_dir)), path)
    return read_stage(spark, path)
