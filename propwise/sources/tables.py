"""Declared schemas of the landed input tables and a reader for them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("baths", T.DoubleType()),
    T.StructField("size", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

NEWS_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("match_rank", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("display_name", T.StringType()),
])

POIS_SCHEMA = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("city", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("baths", T.DoubleType()),
    T.StructField("size_sqft", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("age_years", T.IntegerType()),
    T.StructField("amenities", T.ArrayType(T.StringType())),
])

QUESTIONS_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("sold_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "listings_raw": LISTINGS_SCHEMA,
    "weather_raw": WEATHER_SCHEMA,
    "news_articles": NEWS_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "pois": POIS_SCHEMA,
    "valuation_requests": REQUESTS_SCHEMA,
    "questions": QUESTIONS_SCHEMA,
    "property_sales": SALES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed parquet table, projected to its declared columns.

    The declared schema is applied by name, so a missing column fails when the
    plan is built and extra columns are pruned at the scan.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).listings``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def listings(self) -> DataFrame:
        return self.read("listings_raw")

    @property
    def weather(self) -> DataFrame:
        return self.read("weather_raw")

    @property
    def news(self) -> DataFrame:
        return self.read("news_articles")

    @property
    def gazetteer(self) -> DataFrame:
        return self.read("gazetteer")

    @property
    def pois(self) -> DataFrame:
        return self.read("pois")

    @property
    def requests(self) -> DataFrame:
        return self.read("valuation_requests")

    @property
    def sales(self) -> DataFrame:
        return self.read("property_sales")

    @property
    def questions(self) -> DataFrame:
        return self.read("questions")
