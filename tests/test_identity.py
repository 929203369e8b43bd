"""Records of one property against joining sets one link at a time, on made-up listings."""

import random
from collections import Counter

from propwise.operators.identity import identify_properties

SCHEMA = "listing_id long, property_id string, url string"


def expected(rows):
    group = {r[0]: {r[0]} for r in rows}
    seen = {}
    for i, prop, url in rows:
        for key in (("id", prop), ("page", url and url.split("?")[0])):
            if key[1]:
                a, b = group[i], group[seen.setdefault(key, i)]
                if a is not b:
                    a |= b
                    for k in b:
                        group[k] = a
    ids = {r[0]: r[1] for r in rows}
    return sorted((i, min(g), len(g), len({ids[k] for k in g} - {None, ""})) for i, g in group.items())


def found(spark, rows):
    return sorted(tuple(r) for r in identify_properties(spark.createDataFrame(rows, SCHEMA)).collect())


def test_groups_equal_joined_sets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, "", "P1", *(f"p{rng.randrange(250)}" for _ in range(6))]),
             rng.choice([None, "", "?x", f"u/{rng.randrange(300)}", f"u/{rng.randrange(300)}?from={i}?"])) for i in rng.sample(range(9000), 500)]
    assert found(spark, rows) == expected(rows)


def test_long_chain_and_crowded_property(spark):
    """Each record of the chain shares its id with the one before and its page with the one after."""
    chain = [(1000 - i, f"c{i // 2}", f"u/{(i + 1) // 2}") for i in range(200)]
    crowd = [(2000 + i, "crowd", None) for i in range(800)]
    got = found(spark, chain + crowd)
    assert got == expected(chain + crowd) and Counter(r[1] for r in got) == {801: 200, 2000: 800}


def test_no_records(spark):
    assert identify_properties(spark.createDataFrame([], SCHEMA)).count() == 0
