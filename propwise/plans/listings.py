"""Listing jobs: parsing, serving table, quarantine, current table, CSV, samples."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import split_hash
from propwise.operators import cleaning, identity, market
from propwise.operators.feeds import merge_feeds
from propwise.operators.history import price_history
from propwise.plans.common import serving
from propwise.sources.csv_files import ingest_listings_csv, read_listings_csv, write_listings_csv
from propwise.sources.stages import read_stage, settled, write_stage
from propwise.sources.tables import Tables
from propwise.sources.workspace import new_run_dir


def parse_listing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized keys, title-cased names, sizes, ratios and listing date per raw listing."""
    return cleaning.parse_listing_fields(Tables(spark, tables_dir).listings)


def prepare_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the serving listing table; returns it as written."""
    df = serving(spark, tables_dir, rank=True).select(*cleaning.SERVING_COLUMNS)
    out = out_dir or new_run_dir(spark, "prepare_listings")
    path = os.path.join(out, "serving_listings")
    write_stage(df, path)
    return read_stage(spark, path)


def merge_listing_feeds(spark: SparkSession, feeds: Mapping[object, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Write listing ``feeds`` with different columns as one serving table; returns it as written.

    Fails before anything is written if any feed lacks a required column.
    Neighborhood ranks are taken over all feeds together.
    """
    served = settled(cleaning.serving_listings(merge_feeds(feeds), rank=False, extra=["feed"]))
    path = os.path.join(out_dir or new_run_dir(spark, "merge_listing_feeds"), "serving_listings")
    write_stage(cleaning.with_neighborhood_rank(served), path)
    return read_stage(spark, path)


def quarantine_incomplete_listings(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Write quarantined raw rows with reasons and the kept rows; return (listing_id, reason)."""
    listings = Tables(spark, tables_dir).listings
    kept, bad = cleaning.split_quarantine(listings)
    out = out_dir or new_run_dir(spark, "quarantine")
    write_stage(bad, os.path.join(out, "quarantine"))
    write_stage(kept, os.path.join(out, "serving_input"))
    q = read_stage(spark, os.path.join(out, "quarantine"))
    return q.select("listing_id", F.explode("reasons").alias("reason"))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_count(Tables(spark, tables_dir).listings)


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record per property, applied as an idempotent upsert into an empty table."""
    listings = Tables(spark, tables_dir).listings
    empty = listings.where(F.lit(False))
    return cleaning.upsert_current(empty, listings)


def property_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price versions of every property over its scrapes."""
    return price_history(Tables(spark, tables_dir).listings)


def export_listings_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export listings as CSV with a header, then read them back with the declared schema."""
    out = out_dir or new_run_dir(spark, "export_csv")
    path = os.path.join(out, "listings_csv")
    write_listings_csv(Tables(spark, tables_dir).listings, path)
    return read_listings_csv(spark, path)


def ingest_listings(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land listing CSV files as the typed raw listing table; returns it as written."""
    df = ingest_listings_csv(spark, csv_dir)
    out = out_dir or new_run_dir(spark, "ingest")
    path = os.path.join(out, "listings_raw")
    write_stage(df, path)
    return read_stage(spark, path)


def first_listings(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return Tables(spark, tables_dir).listings.orderBy("listing_id").limit(n)


def sample_listings(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` rows with the smallest stable hash of their id; independent of partitioning."""
    d = Tables(spark, tables_dir).listings.withColumn("sample_hash", split_hash(F.col("listing_id"), seed))
    return d.orderBy("sample_hash", "listing_id").limit(n)


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.distinct_domains(serving(spark, tables_dir), Tables(spark, tables_dir).listings)


def listings_in_location(spark: SparkSession, tables_dir: str, city: str = "varunapur",
                         neighborhood: str = "LOTUS LAYOUT ") -> DataFrame:
    return market.listings_in_location(serving(spark, tables_dir), city, neighborhood)


def identify_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identify_properties(Tables(spark, tables_dir).listings)
