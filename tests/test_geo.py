import math
import random
from propwise.operators.geo import amenities_within_radius, amenity_scores


def test_amenity_score_rules(spark):
    # One location with school, hospital, cafe and parking in range scores 14;
    # a location with one cafe falls back to max(30, 3 * length mod 70).
    locs = spark.createDataFrame([("c", "a" * 11, 0.0, 0.0), ("c", "b" * 20, 1.0, 1.0), ("c", "c" * 24, 2.0, 2.0),
                                  ("c", "full", 5.0, 5.0)],
                                 "city string, neighborhood string, latitude double, longitude double")
    pois = spark.createDataFrame([(1, "cafe", 0.0, 0.0), (2, "cafe", 1.0, 1.0), (3, "cafe", 2.0, 2.0),
                                  (4, "school", 5.0, 5.0), (5, "hospital", 5.0, 5.0), (6, "cafe", 5.0, 5.0),
                                  (7, "parking", 5.0, 5.0), (8, "School", 5.0, 5.0)],
                                 "poi_id long, amenity string, latitude double, longitude double")
    pairs = amenities_within_radius(locs, pois)
    got = {r.neighborhood: r.amenity_score for r in amenity_scores(locs, pairs).collect()}
    assert got == {"a" * 11: 33, "b" * 20: 60, "c" * 24: 30, "full": 14}
