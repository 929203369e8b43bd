"""Listing cleaning: parsed fields, the serving table, quarantine, duplicates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import (
    AS_OF, DEFAULT_LISTING_DATE, listing_date, norm, safe_div, size_mid, size_num, title_case,
)
from propwise.operators.quantiles import average_percent_rank

# Columns a listing table must have before it can be served.
REQUIRED_COLUMNS = ("price", "size", "neighborhood", "city")


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns the job needs."""


def conform_schema(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Strip and lower-case the column names; fail naming every missing column."""
    names = [c.strip().lower() for c in df.columns]
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))
    return df.toDF(*names)


def parse_listing_fields(listings: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Normalized keys, title-cased names, sizes, ratios and the listing date."""
    mid = size_mid("size")
    num = size_num("size")
    return listings.select(
        "listing_id",
        norm("city").alias("city_key"),
        norm("neighborhood").alias("neighborhood_key"),
        title_case("city").alias("city_title"),
        title_case("neighborhood").alias("neighborhood_title"),
        mid.alias("size_mid"),
        num.alias("size_num"),
        safe_div(F.col("price"), num).alias("price_per_sqft"),
        safe_div(mid, F.col("beds")).alias("sqft_per_bed"),
        listing_date(F.col("date"), as_of).alias("listing_date"),
    )


def listing_date_or_default(date_text: F.Column, as_of: _dt.date = AS_OF,
                            default: _dt.date = DEFAULT_LISTING_DATE) -> F.Column:
    """Listing date; a missing date text gets the default date, junk stays null."""
    return F.when(date_text.isNull(), F.lit(default)).otherwise(listing_date(date_text, as_of))


def serve_rows(df: DataFrame, extra=()) -> DataFrame:
    """Serving projection of rows that already carry numeric ``size_sqft`` and a ``date``.

    Keeps rows with a price and a size, title-cases the names, fills beds and
    baths with 2 and type with ``Unknown``, and derives price per sqft. The
    neighborhood rank is added separately by :func:`with_neighborhood_rank`
    so that queries which do not need it skip its shuffles.
    """
    kept = df.where(F.col("price").isNotNull() & F.col("size_sqft").isNotNull())
    return kept.select(
        "listing_id",
        title_case("city").alias("city"),
        title_case("neighborhood").alias("neighborhood"),
        title_case(F.coalesce(F.col("type"), F.lit("Unknown")), strip=False).alias("type"),
        F.coalesce(F.col("beds"), F.lit(2.0)).alias("beds"),
        F.coalesce(F.col("baths"), F.lit(2.0)).alias("baths"),
        F.col("size_sqft").cast("double").alias("size_sqft"),
        F.col("price").cast("double").alias("price"),
        safe_div(F.col("price"), F.col("size_sqft")).alias("price_per_sqft"),
        F.col("date"),
        *extra,
    )


def with_neighborhood_rank(serving: DataFrame) -> DataFrame:
    """Add the percentile rank of price per sqft within (city, neighborhood)."""
    return average_percent_rank(serving, ["city", "neighborhood"], "price_per_sqft",
                                "neighborhood_rank")


def serving_listings(listings: DataFrame, as_of: _dt.date = AS_OF, rank: bool = True, extra=()) -> DataFrame:
    """The serving listing table from raw listings.

    ``size_sqft`` is the first number of the size text (``1,200`` gives 1), a
    missing date text becomes the default listing date, and repeated listings
    stay. With ``rank`` the neighborhood percentile rank is appended. Columns
    named in ``extra`` are kept as they are.
    """
    listings = conform_schema(listings)
    base = listings.select(
        "listing_id", "city", "neighborhood", "type", "beds", "baths", "price",
        size_num("size").alias("size_sqft"),
        listing_date_or_default(F.col("date"), as_of).alias("date"), *extra,
    )
    served = serve_rows(base, extra)
    if rank:
        served = with_neighborhood_rank(served)
    return served


SERVING_COLUMNS = ["listing_id", "city", "neighborhood", "type", "beds", "baths", "size_sqft",
                   "price", "price_per_sqft", "date", "neighborhood_rank"]


def quarantine_reasons(listings: DataFrame) -> DataFrame:
    """One row per listing and reason it cannot be served (no price, no numeric size)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("price").isNull(), F.lit("missing_price")),
        F.when(size_num("size").isNull(), F.lit("missing_size")),
    ))
    return listings.select("listing_id", F.explode(reasons).alias("reason"))


def split_quarantine(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept raw rows, quarantined raw rows with a ``reasons`` array)."""
    reasons = F.array_compact(F.array(
        F.when(F.col("price").isNull(), F.lit("missing_price")),
        F.when(size_num("size").isNull(), F.lit("missing_size")),
    ))
    marked = listings.withColumn("reasons", reasons)
    kept = marked.where(F.size("reasons") == 0).drop("reasons")
    bad = marked.where(F.size("reasons") > 0)
    return kept, bad


def duplicate_count(listings: DataFrame, key: str = "listing_id") -> DataFrame:
    """Rows, and rows repeating an earlier row in every column but the key.

    Grouping treats null as equal to null; counts are partial-aggregated
    before the shuffle, so one heavily copied record costs no single task.
    """
    cols = [c for c in listings.columns if c != key]
    groups = listings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
    )


def current_listings(listings: DataFrame) -> DataFrame:
    """Newest record of each property: greatest ``scraped_at``, then ``listing_id``.

    ``max_by`` is a mergeable aggregate, so a property scraped many times is
    reduced map-side before the shuffle.
    """
    cols = listings.columns
    rec = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col("scraped_at"), F.col("listing_id"))
    return (listings.where(F.col("property_id").isNotNull())
            .groupBy("property_id")
            .agg(F.max_by(rec, order).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in cols]))


def upsert_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new records into a current table: insert new properties, replace only with newer."""
    return current_listings(current.unionByName(updates.select(*current.columns)))
