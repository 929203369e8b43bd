"""Price histories against a walk over each property's scrapes in order, on made-up records."""

import datetime as dt
import itertools
import random

from propwise.operators.history import price_history


def test_histories_equal_a_walk(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice(["a", "b", "b", "B ", None, *map(str, range(20))]), rng.choice([None, 0.0, 90.0, 100.0, 100.0]),
             start + dt.timedelta(hours=rng.randrange(3000))) for i in range(1500)]
    newest = {}
    for i, p, price, at in rows:
        newest[p, at] = max(newest.get((p, at), (-1, None)), (i, price), key=lambda x: x[0])
    expected = []
    for p in {r[1] for r in rows} - {None}:
        scrapes = sorted((at, price) for (q, at), (_, price) in newest.items() if q == p)
        runs = [(price, list(run)) for price, run in itertools.groupby(scrapes, key=lambda s: s[1])]
        for n, (price, run) in enumerate(runs):
            before = runs[n - 1][0] if n else None
            expected.append((p, n + 1, price, run[0][0], runs[n + 1][1][0][0] if n + 1 < len(runs) else None, len(run),
                             price / before if before and price is not None else None))
    df = spark.createDataFrame(rows, "listing_id long, property_id string, price double, scraped_at timestamp_ntz").repartition(5)
    assert {tuple(r) for r in price_history(df).collect()} == set(expected)
    assert price_history(df.limit(0)).count() == 0
