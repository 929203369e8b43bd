import datetime as dt

from pyspark.sql import functions as F

from propwise.functions import (
    decimal_text, listing_date, norm, safe_div, size_mid, size_num, temperature_bin, temperature_scale,
    title_case,
)


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_size_parsing(spark):
    texts = ["1200 sqft", "1000-1500 sqft", "1,200 sqft", "1200.5 sqft", "n/a", None, "", "133 sq yd"]
    assert col_values(spark, texts, size_mid) == [1200, 1250, 100.5, 602.5, None, None, None, 133]
    assert col_values(spark, texts, size_num) == [1200, 1000, 1, 1200.5, None, None, None, 133]


def test_title_and_norm(spark):
    names = ["j.p. nagar", "1st phase", "hsr-layout", "  LOTUS  layout\n", None, "ÉCOLE straße"]
    assert col_values(spark, names, title_case) == [
        "J.P. Nagar", "1St Phase", "Hsr-Layout", "Lotus  Layout", None, "École Straße"]
    assert col_values(spark, names, norm) == [
        "j.p. nagar", "1st phase", "hsr-layout", "lotus  layout", None, "école straße"]
    # Type keeps its outer spaces when title-cased without stripping.
    assert col_values(spark, [" residential land / plot"], lambda c: title_case(c, strip=False)) == [
        " Residential Land / Plot"]


def test_listing_date(spark):
    texts = ["1 mo ago", "2mo ago", "2w ago", "Jan 7, 2025", "2024-03-15", "3/15/2024", "15/03/2024",
             "3/4/2024", "yesterday", " 2024-03-15", "2024-02-30", None, "11 mo ago"]
    got = col_values(spark, texts, lambda c: listing_date(c, dt.date(2025, 3, 31)))
    assert got == [dt.date(2025, 2, 28), dt.date(2025, 1, 31), None, dt.date(2025, 1, 7), dt.date(2024, 3, 15),
                   dt.date(2024, 3, 15), dt.date(2024, 3, 15), dt.date(2024, 3, 4), None, None, None, None,
                   dt.date(2024, 4, 30)]


def test_temperature_categories(spark):
    temps = [0.0, 15.0, 20.0, 30.0, 40.0, 41.0, None]
    assert col_values(spark, temps, temperature_bin, "double") == [
        None, "cold", "cold", "moderate", "hot", None, None]
    assert col_values(spark, temps, temperature_scale, "double") == [
        "cold", "moderate", "moderate", "moderate", "hot", "hot", None]


def test_decimal_text_and_division(spark):
    assert col_values(spark, [28.0, 27.41, -3.5, 0.1, None], decimal_text, "double") == [
        "28.0", "27.41", "-3.5", "0.1", None]
    df = spark.createDataFrame([(100.0, 0.0), (100.0, None), (100.0, 4.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_div(F.col("a"), F.col("b"))).collect()] == [None, None, 25.0]
