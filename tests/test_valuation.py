import datetime as dt

import pytest
from pyspark.sql import functions as F
from propwise.operators.market import neighborhood_roi


def test_roi_scaling(spark):
    stats = spark.createDataFrame([("c", "a", 10, 5000.0), ("c", "b", 6, 8000.0)],
                                  "city string, neighborhood string, n_listings long, median_ppsf double")
    got = {r.neighborhood: r.roi_score for r in neighborhood_roi(stats).collect()}
    assert got == {"a": pytest.approx(5000.0), "b": pytest.approx(4800.0)}


def test_city_mentions_take_the_first_listed_city(spark):
    from propwise.operators.advisor import classify_questions, match_city_mentions
    serving = spark.createDataFrame(
        [(1, "Pur"), (2, "Varunapur"), (3, "Sarovar City"), (4, None), (5, "Pur")],
        "listing_id long, city string")
    # Made-up advisor questions.
    qs = spark.createDataFrame(
        [(1, "max price in VARUNAPUR"), (2, "sarovar city or varunapur?"), (3, None), (4, "   "),
         (5, "price in atlantis"), (6, "minutes to pur")], "question_id long, text string")
    a = {r.question_id: r.city for r in match_city_mentions(qs, serving).collect()}
    assert a == {1: "Pur", 2: "Pur", 3: None, 4: None, 5: None, 6: "Pur"}
    intents = {r.question_id: r.intent for r in classify_questions(qs).collect()}
    assert intents == {1: "max", 2: "other", 3: "other", 4: "other", 5: "summary", 6: "other"}
