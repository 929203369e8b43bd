import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from propwise.operators.quantiles import average_percent_rank, grouped_quantiles, ordered_positions, with_running_total


def make_rows(seed=3, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds most rows; values repeat to create ties.
        g = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        v = rnd.choice([None, float(round(rnd.gauss(100, 30))), rnd.random() * 50, 7.0])
        rows.append((i, g, v))
    rows += [(n + 1, "single", 5.0), (n + 2, "empty", None)]
    return rows


@pytest.fixture(params=[1, 8, 50])
def partitions(spark, request):
    """Few ranges and more ranges than some groups have values, none of them joined together."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def test_grouped_quantiles_match_numpy(spark, partitions):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "p0": 0.0, "p1": 1.0}
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).dropna(subset=["g", "v"])
    assert set(got) == set(pdf["g"])
    for g, part in pdf.groupby("g"):
        vals = part["v"].to_numpy()
        assert got[g]["n_values"] == len(vals)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-9)


def test_percent_rank_matches_pandas(spark, partitions):
    rows = make_rows(seed=5)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["r"] for r in average_percent_rank(df, ["g"], "v", "r").collect()}
    assert len(got) == len(rows)
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    expected = pdf.groupby("g")["v"].rank(pct=True)
    for i, e in zip(pdf["id"], expected):
        if pd.isna(e):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(e, rel=1e-12)


def test_rank_example(spark):
    df = spark.createDataFrame([(1, "x", 10.0), (2, "x", 20.0), (3, "x", 20.0), (4, "x", 40.0), (5, "x", None)],
                               "id long, g string, v double")
    got = {r["id"]: r["r"] for r in average_percent_rank(df, ["g"], "v", "r").collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}


def test_ordered_positions(spark):
    rows = make_rows(seed=9)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = [r["id"] for r in ordered_positions(df, "v", "id", "pos").orderBy("pos").collect()]
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).sort_values(["v", "id"], na_position="last")
    assert got == list(pdf["id"])


def test_no_task_holds_a_frequent_group_or_value(spark, partitions):
    """One group has most rows and one value most of those: only its count is dealt out."""
    df = spark.range(60_000).selectExpr("id", "if(id % 10 = 0, 'x', 'hot') g", "if(id % 3 > 0, 7.0D, double(id % 5000)) v")
    placed = with_running_total(df.groupBy("g", "v").count(), ["g"], ["v"], F.col("count"))
    assert placed.count() == df.select("g", "v").distinct().count()
    got = grouped_quantiles(df, ["g"], "v", {"q": 0.9, "m": 0.5}).toPandas().set_index("g")
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        assert (got.q[g], got.m[g], got.n_values[g]) == (part.v.quantile(0.9), part.v.median(), len(part))
    ranked = average_percent_rank(df, ["g"], "v", "r").toPandas().set_index("id").r.sort_index()
    assert np.allclose(ranked, pdf.set_index("id").groupby("g").v.rank(pct=True).sort_index())


def test_empty_tables(spark):
    df = spark.createDataFrame([], "id long, g string, v double")
    assert grouped_quantiles(df, ["g"], "v", {"q": 0.5}).count() == grouped_quantiles(df, [], "v", {"q": 0.5}).count() == 0
    assert average_percent_rank(df, ["g"], "v", "r").count() == ordered_positions(df, "v", "id", "p").count() == 0
