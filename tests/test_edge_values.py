"""Values at the edges of parsers, bins and encodings."""

import datetime

from pyspark.sql import functions as F

from propwise.functions.dates import listing_date
from propwise.operators import advisor, charts


def test_relative_date_out_of_range_is_null(spark):
    texts = ["99999999999 mo ago", "2000000000 mo ago", "1 mo ago"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(listing_date(F.col("t"), datetime.date(2024, 3, 31))).collect()
    assert [r[0] for r in got] == [None, None, datetime.date(2024, 2, 29)]


def test_histogram_bins_at_powers_of_two(spark):
    for n, bins in ((2, 2), (3, 3), (4, 3), (5, 4), (1024, 11)):
        series = spark.range(n).select(F.lit("s").alias("series"), F.col("id").cast("double").alias("v"))
        assert charts.histograms(series).count() == bins


def test_blank_city_is_part_of_every_question(spark):
    questions = spark.createDataFrame([(1, "price in pur"), (2, "trend"), (3, None)], "question_id int, text string")
    serving = spark.createDataFrame([("Pur", 2), ("", 5)], "city string, listing_id int")
    assert {r[0]: r[1] for r in advisor.match_city_mentions(questions, serving).collect()} == {1: "Pur", 2: "", 3: None}
