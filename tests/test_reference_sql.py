"""Spark jobs against the reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from propwise.plans import advisor, enrichment, listings, market, monitoring, reference_sql, valuation

TABLES = ["listings_raw", "weather_raw", "news_articles", "gazetteer", "pois", "valuation_requests", "questions"]
JOBS = {}
for module in (market, listings, enrichment, valuation, advisor, monitoring):
    for name in reference_sql.ALL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_matches_reference_sql(spark, duck, sf001, name):
    df = JOBS[name](spark, sf001)
    cols = df.columns
    got = sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)
    sel = ", ".join(f'"{c}"' for c in cols)
    want = sorted((tuple(canon(x) for x in r) for r in duck.execute(
        f"SELECT {sel} FROM ({reference_sql.ALL[name]})").fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
