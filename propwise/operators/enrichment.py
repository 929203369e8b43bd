"""Raw listings to the geocoded stage: weather, parsed fields, outliers, coordinates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import AS_OF, norm, safe_div, size_mid, size_num, temperature_bin
from propwise.operators.cleaning import listing_date_or_default
from propwise.operators.geo import geocode_locations
from propwise.operators.outliers import iqr_passes

LAND = "residential land / plot"

ENRICHED_COLUMNS = ["listing_id", "city", "neighborhood", "type", "beds", "baths", "size", "price",
                    "date", "temperature", "humidity", "weather", "size_sqft", "price_per_sqft",
                    "temp_category", "clean_location", "latitude", "longitude"]


def cleaned_stage(merged: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Weather-merged listings with parsed size, ratio, date and temperature bins.

    ``merged`` is the output of ``enrich_weather`` (city already normalized).
    """
    num = size_num("size")
    return merged.select(
        "listing_id", "city", "neighborhood", "type", "beds", "baths",
        num.alias("size"), "price",
        listing_date_or_default(F.col("date"), as_of).alias("date"),
        "temperature", "humidity", "weather",
        size_mid("size").alias("size_sqft"),
        safe_div(F.col("price"), num).alias("price_per_sqft"),
        temperature_bin(F.col("temperature")).alias("temp_category"),
    )


def remove_outliers(cleaned: DataFrame) -> DataFrame:
    survivors, _ = iqr_passes(cleaned)
    return survivors


def geocoded_stage(outlier_free: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Adds the geocoding key and coordinates looked up once per distinct location."""
    d = outlier_free.withColumn("clean_location", norm("neighborhood"))
    geo = geocode_locations(d.select("city", F.col("clean_location").alias("neighborhood")), gazetteer)
    geo = geo.select(F.col("city").alias("_gc"), F.col("neighborhood").alias("_gn"), "latitude", "longitude")
    j = d.join(geo, (d["city"] == geo["_gc"]) & (d["clean_location"] == geo["_gn"]), "left")
    return j.select(*ENRICHED_COLUMNS)


def is_land(type_col: F.Column) -> F.Column:
    """Land plots; a null type counts as residential."""
    return F.coalesce(F.lower(type_col) == LAND, F.lit(False))


def split_land_residential(enriched: DataFrame) -> DataFrame:
    return enriched.select("listing_id",
                           F.when(is_land(F.col("type")), "land").otherwise("residential").alias("segment"))


def residential_sqft_per_bed(enriched: DataFrame) -> DataFrame:
    r = enriched.where(~is_land(F.col("type")) & (F.col("beds") > 0))
    return r.select("listing_id", "beds", "size_sqft",
                    safe_div(F.col("size_sqft"), F.col("beds")).alias("sqft_per_bed"))


def price_by_bedrooms(enriched: DataFrame) -> DataFrame:
    from propwise.operators.quantiles import grouped_quantiles
    r = enriched.where(~is_land(F.col("type")) & (F.col("beds") > 0))
    basic = r.groupBy("beds").agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("min_price"),
                                  F.max("price").alias("max_price"))
    med = grouped_quantiles(r, ["beds"], "price", {"median_price": 0.5})
    return (basic.join(med.select("beds", "median_price"), "beds", "left")
            .select("beds", "n", "min_price", "median_price", "max_price"))
