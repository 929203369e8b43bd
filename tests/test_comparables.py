"""Nearest listings against sorting every match of a request, on made-up listings with a crowded neighborhood."""

import random

from propwise.operators.comparables import comparable_listings


def test_nearest_listings_equal_brute_force(spark):
    rng = random.Random(6)

    def place():
        return (rng.choice(["Pune", " pune ", None, "Goa"]), rng.choice(["Lotus"] * 8 + ["Park", None]), rng.choice(["Villa", "VILLA", "Studio"]))
    listings = [(i, f"p{i}", *place(), 2.0, 1.0, rng.choice([None, 700.0, *range(600, 1500, 7)]), float(i), 1.0) for i in rng.sample(range(5000), 900)]
    requests = [(i, *place(), rng.choice([None, 50.0, 700.0, 9000.0, *range(500, 1600, 50)])) for i in range(150)]
    listed = spark.createDataFrame([(*r[:7], r[7] and float(r[7]), *r[8:]) for r in listings],
                                   "listing_id long, property_id string, city string, neighborhood string, type string, beds double, baths double, size_sqft double, price double, price_per_sqft double")
    asked = spark.createDataFrame([(*r[:4], r[4] and float(r[4])) for r in requests], "request_id long, city string, neighborhood string, type string, size_sqft double")

    def key(city, neighborhood, kind):
        return city and city.strip().lower(), neighborhood and neighborhood.strip().lower(), kind.lower()
    expected = []
    for i, *where, size in requests:
        if size is not None and None not in key(*where):
            near = sorted((abs(r[7] - size), r[0]) for r in listings if r[7] is not None and key(*r[2:5]) == key(*where))[:10]
            expected += [(i, n, listing) for n, (_, listing) in enumerate(near, 1)]
    got = comparable_listings(asked, listed)
    assert sorted((r.request_id, r.position, r.listing_id) for r in got.collect()) == expected
    assert got.columns == ["request_id", "position", "listing_id", "property_id", "beds", "baths", "size_sqft", "price", "price_per_sqft"]
    assert comparable_listings(asked, listed.limit(0)).count() == comparable_listings(asked.limit(0), listed).count() == 0
