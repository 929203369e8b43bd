"""Gap reports on a few made-up places."""

from propwise.operators.monitoring import amenity_gaps, request_coverage

SCORES = "city string, neighborhood string, n_pois long, weight_sum long, amenity_score int"


def test_gaps_of_amenities(spark):
    scores = spark.createDataFrame([("a", "x", 2, 4, 50), ("a", "y", 3, 5, 10), ("b", "x", 0, 0, 50)], SCORES)
    places = spark.createDataFrame([("a", "x", 1.0, 2.0), ("a", "y", 3.0, 4.0), ("b", "x", 5.0, 6.0)], "city string, neighborhood string, latitude double, longitude double")
    serving = spark.createDataFrame([(" A", "X"), ("a", "x "), ("a", "y"), (None, "x")], "city string, neighborhood string")
    assert sorted(map(tuple, amenity_gaps(scores, places, serving).collect())) == [("a", "x", 1.0, 2.0, 2, 4, 50, 2), ("b", "x", 5.0, 6.0, 0, 0, 50, 0)]


def test_coverage_counts_each_request_once(spark):
    scores = spark.createDataFrame([("a", "x", 2, 4, 50), ("a", "y", 3, 5, 10)], SCORES)
    news = spark.createDataFrame([("a",)], "city string")
    asked = spark.createDataFrame([("A", "x", 0.5), ("a ", "Y", None), ("a", "z", 0.1), ("b", "x", None)], "city string, neighborhood string, neighborhood_rank double")
    got = {r.city: tuple(r)[1:] for r in request_coverage(asked, news, scores).collect()}
    assert got == {"a": (3, 1, 0, 2, 1 / 3, 2 / 3), "b": (1, 1, 1, 1, 1.0, 1.0)}
