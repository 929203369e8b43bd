import datetime as dt

import pytest
from pyspark.sql import functions as F

from propwise.operators.cleaning import MissingColumnsError, serving_listings
from propwise.plans.listings import merge_listing_feeds
from propwise.sources.stages import settled
from propwise.sources.tables import Tables


def test_missing_columns_are_named_with_their_feed(spark, tmp_path):
    good = spark.createDataFrame([(1, "c", "n", "900", 1.0)], "listing_id long, City string, neighborhood string, size string, price double")
    with pytest.raises(MissingColumnsError) as error:
        merge_listing_feeds(spark, {"daily": good.drop("price", "City"), "weekly": good, "old": good.withColumn(" PRICE", F.lit(1))}, str(tmp_path / "out"))
    assert "feed daily lacks price, city" in str(error.value) and "feed old has price more than once" in str(error.value)
    assert "weekly" not in str(error.value) and not (tmp_path / "out").exists()


def test_feeds_equal_one_table(spark, sf001):
    """Splitting the listings by feed changes only what a feed doesn't have."""
    source = Tables(spark, sf001).listings.limit(2000).cache()
    whole = {r.listing_id: r for r in settled(serving_listings(source)).collect()}
    odd = source.where("listing_id % 2 = 1").drop("type", "date").select(F.col("price").cast("string").alias(" Price "), "*").drop("price")
    merged = merge_listing_feeds(spark, {0: source.where("listing_id % 2 = 0"), 1: odd.select("*", F.lit("x").alias("feed"))}).collect()
    assert len(merged) == len(whole)
    for r in merged:
        expected = whole[r.listing_id].asDict() | {"feed": r.listing_id % 2}
        if r.feed:
            expected |= {"type": "Unknown", "date": dt.date(2024, 7, 1)}
        assert r.asDict() == expected


def test_values_of_other_types_are_null(spark):
    feed = spark.createDataFrame([(i, "c", "n", "900 sqft", p) for i, p in enumerate(["12", "NaN", "Infinity", "12d", "much", None, " 7.5 "])],
                                 "listing_id int, city string, neighborhood string, size string, price string")
    assert {r.listing_id: r.price for r in merge_listing_feeds(spark, {0: feed}).collect()} == {0: 12.0, 6: 7.5}
