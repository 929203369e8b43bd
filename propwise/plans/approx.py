"""Approximate variants for very large listing tables.

They use mergeable sketches (``percentile_approx``, theta sketches) with
bounded memory per group instead of exact order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators.market import KEYS, MIN_LISTINGS, group_counts
from propwise.plans.common import serving

# 1/ACCURACY bounds the relative rank error of percentile_approx.
ACCURACY = 10000


def approx_city_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = serving(spark, tables_dir).where(F.col("city").isNotNull())
    return s.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile_approx("price", 0.5, ACCURACY).alias("median_price"),
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.percentile_approx("price_per_sqft", 0.5, ACCURACY).alias("median_ppsf"))


def approx_neighborhood_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = serving(spark, tables_dir)
    for k in KEYS:
        s = s.where(F.col(k).isNotNull())
    g = s.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_listings"),
                             F.percentile_approx("price_per_sqft", 0.5, ACCURACY).alias("median_ppsf"))
    return g.where(F.col("n_listings") > MIN_LISTINGS)


#: Binary logarithm of the hashes a theta sketch keeps: it is exact up to 16,384
#: different values, and off by 0.8% (one standard deviation) beyond.
SKETCH_SIZE = 14


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and an estimate of distinct neighborhoods per city, from sketches that merge across tasks."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("neighborhood", SKETCH_SIZE))
    return (serving(spark, tables_dir).where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("n_listings"), F.coalesce(estimate, F.lit(0)).cast("bigint").alias("approx_neighborhoods")))
