"""Repeat-price index against a dense least-squares fit of every single pair, on made-up listings."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from propwise.operators.price_index import city_price_index

SCHEMA = "listing_id long, property_id string, city string, price double, scraped_at timestamp_ntz"


def plain_index(rows):
    newest = {}
    for i, home, city, price, at in sorted(rows, key=lambda r: (r[4], r[0])):
        if home is not None and city is not None and price is not None and price > 0:
            newest[city.strip().lower(), home, date(at.year, at.month, 1)] = price
    pairs = {}
    series = sorted(newest.items())
    for ((city, home, a), p), ((city2, home2, b), q) in zip(series, series[1:], strict=False):
        if (city, home) == (city2, home2) and 0.5 <= q / p <= 2:
            pairs.setdefault(city, []).append((a, b, np.log(q / p)))
    out = {}
    for city, changes in pairs.items():
        months = sorted({m for a, b, _ in changes for m in (a, b)})
        base = {m: m for m in months}
        for _ in months:
            for a, b, _ in changes:
                base[a] = base[b] = min(base[a], base[b])
        rows_of = np.array([[(m == b) - (m == a) for m in months] for a, b, _ in changes], float)
        fit = dict(zip(months, np.linalg.lstsq(rows_of, np.array([c for *_, c in changes]), rcond=None)[0], strict=True))
        for m in months:
            out[city, m] = (base[m], np.exp(fit[m] - fit[base[m]]), sum(m in (a, b) for a, b, _ in changes))
    return out


def test_index_equals_dense_fit(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, *(f"p{k}" for k in range(60))]), rng.choice(["Pune", " pune", "Goa", None]), rng.choice([None, 0.0, 9e5, *(1e5 * 1.1**k for k in range(9))]),
             datetime(rng.choice([2021, 2023]), rng.randrange(1, 13), rng.randrange(1, 29))) for i in range(500)]
    # Two months that nothing connects with the others.
    rows += [(900 + i, "far", "Goa", 100.0 + i, datetime(2030, 1 + i, 5)) for i in range(2)]
    got = {(r.city, r.month): (r.base_month, r.price_index, r.n_pairs) for r in city_price_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = plain_index(rows)
    assert got.keys() == want.keys() and got["goa", date(2030, 2, 1)][0] == date(2030, 1, 1)
    for key, (base, index, n) in want.items():
        assert got[key] == (base, pytest.approx(index, rel=1e-9), n)


def test_steady_rise_in_a_changing_market(spark):
    """Every price rises by 1% a month while cheaper homes join: the index rises by 1% too."""
    rows = [(100 * k + m, f"p{k}", "Goa", 1e6 / (k + 1) * 1.01**m, datetime(2024, m + 1, 3)) for k in range(10) for m in range(k, 12, 1 + k % 2)]
    got = city_price_index(spark.createDataFrame(rows, SCHEMA)).orderBy("month").collect()
    assert [r.price_index for r in got] == pytest.approx([1.01**m for m in range(12)])
    assert city_price_index(spark.createDataFrame([], SCHEMA)).count() == 0
