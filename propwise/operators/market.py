"""Market statistics over the serving listings: medians, rankings, top-k, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwise.operators.quantiles import grouped_quantiles

KEYS = ["city", "neighborhood"]
MIN_LISTINGS = 5


def _non_null(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def group_counts(serving: DataFrame, keys=KEYS) -> DataFrame:
    return _non_null(serving, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_listings"))


def neighborhood_stats(serving: DataFrame, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """(city, neighborhood, n_listings, median_ppsf) for groups with more than ``min_listings`` rows."""
    counts = group_counts(serving).where(F.col("n_listings") > min_listings)
    rows = serving.join(counts.select(*KEYS), KEYS, "left_semi")
    med = grouped_quantiles(rows, KEYS, "price_per_sqft", {"median_ppsf": 0.5})
    return counts.join(med.select(*KEYS, "median_ppsf"), KEYS, "left")


def neighborhood_roi(stats: DataFrame) -> DataFrame:
    """roi_score = median_ppsf x n_listings / M, M the largest n_listings overall.

    M comes from a one-row aggregate that is broadcast: its size is one row
    whatever the data size.
    """
    m = stats.agg(F.max("n_listings").alias("_m"))
    return (stats.join(F.broadcast(m), F.lit(True), "inner")
            .withColumn("roi_score", F.col("median_ppsf") * F.col("n_listings") / F.col("_m"))
            .select("city", "neighborhood", "n_listings", "median_ppsf", "roi_score"))


def best_investments(roi: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` neighborhoods by roi_score; ties by city, neighborhood."""
    order = [F.col("roi_score").desc_nulls_last(), F.col("city").asc(), F.col("neighborhood").asc()]
    top = roi.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "city", "neighborhood", "median_ppsf", "roi_score")


def neighborhoods_by_price(stats: DataFrame, k: int = 10, highest: bool = True) -> DataFrame:
    """Per city, the ``k`` neighborhoods with the highest (or lowest) median price per sqft."""
    med = F.col("median_ppsf").desc_nulls_last() if highest else F.col("median_ppsf").asc_nulls_last()
    w = Window.partitionBy("city").orderBy(med, F.col("neighborhood").asc())
    return (stats.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select("city", "position", "neighborhood", "median_ppsf", "n_listings"))


def city_price_summary(serving: DataFrame) -> DataFrame:
    """Per city: rows, median/mean/min/max price and median price per sqft.

    Both medians are computed in one pass by stacking the two value columns
    under a metric key.
    """
    s = serving.where(F.col("city").isNotNull())
    basic = s.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    stacked = s.select("city", F.explode(F.array(
        F.struct(F.lit("price").alias("m"), F.col("price").cast("double").alias("v")),
        F.struct(F.lit("ppsf").alias("m"), F.col("price_per_sqft").alias("v")))).alias("x"))
    stacked = stacked.select("city", F.col("x.m").alias("metric"), F.col("x.v").alias("v"))
    med = grouped_quantiles(stacked, ["city", "metric"], "v", {"q": 0.5})
    med = med.groupBy("city").agg(
        F.max(F.when(F.col("metric") == "price", F.col("q"))).alias("median_price"),
        F.max(F.when(F.col("metric") == "ppsf", F.col("q"))).alias("median_ppsf"))
    return (basic.join(med, "city", "left")
            .select("city", "n_listings", "median_price", "avg_price", "min_price", "max_price",
                    "median_ppsf"))


def city_median_ppsf(serving: DataFrame) -> DataFrame:
    s = serving.where(F.col("city").isNotNull())
    cities = s.select("city").distinct()
    med = grouped_quantiles(s, ["city"], "price_per_sqft", {"median_ppsf": 0.5})
    return cities.join(med.select("city", "median_ppsf"), "city", "left")


def top_cities(serving: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with the highest median price per sqft."""
    order = [F.col("median_ppsf").desc_nulls_last(), F.col("city").asc()]
    top = city_median_ppsf(serving).orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "city", "median_ppsf")


def typical_features(serving: DataFrame, band: float = 0.1) -> DataFrame:
    """Mean beds, baths and size of a city's listings priced near its max and min price.

    The two anchors per city are joined back on city with the price band as
    a join condition, so every listing is compared only with its own city's
    two anchors.
    """
    s = serving.where(F.col("city").isNotNull())
    ext = s.groupBy("city").agg(F.max("price").alias("_max"), F.min("price").alias("_min"))
    anchors = ext.select("city", F.explode(F.array(
        F.struct(F.lit("max").alias("anchor"), F.col("_max").alias("anchor_price")),
        F.struct(F.lit("min").alias("anchor"), F.col("_min").alias("anchor_price")))).alias("a"))
    anchors = anchors.select(F.col("city").alias("_c"), "a.anchor", "a.anchor_price")
    cond = ((s["city"] == anchors["_c"])
            & (F.abs(s["price"] - anchors["anchor_price"]) <= band * anchors["anchor_price"]))
    j = s.select("city", "price", "beds", "baths", "size_sqft").join(anchors, cond, "inner")
    return j.groupBy("city", "anchor", "anchor_price").agg(
        F.count(F.lit(1)).alias("n_similar"), F.avg("beds").alias("avg_beds"),
        F.avg("baths").alias("avg_baths"), F.avg("size_sqft").alias("avg_size_sqft"))


def supported_neighborhoods(serving: DataFrame, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """Serving rows of neighborhoods with more than ``min_listings`` rows, with the group size."""
    counts = group_counts(serving).where(F.col("n_listings") > min_listings)
    return serving.join(counts, KEYS, "inner").select("listing_id", "city", "neighborhood", "n_listings")


def yearly_price_trend(serving: DataFrame, min_listings: int = MIN_LISTINGS) -> DataFrame:
    """Median price per sqft by (city, neighborhood, year) for qualifying neighborhoods.

    Undated rows count toward qualification but form no year.
    """
    counts = group_counts(serving).where(F.col("n_listings") > min_listings).select(*KEYS)
    dated = (serving.join(counts, KEYS, "left_semi").where(F.col("date").isNotNull())
             .withColumn("year", F.year("date")))
    years = dated.select(*KEYS, "year").distinct()
    med = grouped_quantiles(dated, KEYS + ["year"], "price_per_sqft", {"median_ppsf": 0.5})
    return years.join(med.select(*KEYS, "year", "median_ppsf"), KEYS + ["year"], "left")


def price_box_stats(serving: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics of price per sqft by neighborhood and by (city, type)."""
    v = serving.select("city", F.explode(F.array(
        F.struct(F.lit("neighborhood").alias("grain"), F.col("neighborhood").alias("group_value")),
        F.struct(F.lit("type").alias("grain"), F.col("type").alias("group_value")))).alias("g"),
        F.col("price_per_sqft").alias("v"))
    v = v.select("g.grain", "city", "g.group_value", "v")
    v = _non_null(v, ["city", "group_value", "v"])
    keys = ["grain", "city", "group_value"]
    q = grouped_quantiles(v, keys, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.select(*keys, "q1", "median", "q3",
                      (F.col("q1") - whisker * (F.col("q3") - F.col("q1"))).alias("_lf"),
                      (F.col("q3") + whisker * (F.col("q3") - F.col("q1"))).alias("_uf"))
    j = v.join(fences.select(*keys, "_lf", "_uf"), keys, "inner")
    whiskers = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf"))).alias("n_outliers"))
    return (whiskers.join(fences.select(*keys, "q1", "median", "q3"), keys, "inner")
            .select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"))


METRICS = ["price_per_sqft", "beds", "baths", "size_sqft"]


def metric_pair_summary(serving: DataFrame, metrics=METRICS) -> DataFrame:
    """Per neighborhood and metric pair: n, means and the sample correlation.

    All statistics are algebraic aggregates, combined map-side before the
    shuffle.
    """
    pairs = [(a, b) for i, a in enumerate(metrics) for b in metrics[i + 1:]]
    exploded = _non_null(serving, KEYS).select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(a).alias("mx"), F.lit(b).alias("my"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs])).alias("p"))
    e = exploded.select(*KEYS, F.col("p.mx").alias("metric_x"), F.col("p.my").alias("metric_y"),
                        F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(both, F.col("x"))
    y = F.when(both, F.col("y"))
    g = e.groupBy(*KEYS, "metric_x", "metric_y").agg(
        F.count_if(both).alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"),
        F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    corr = F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return g.select(*KEYS, "metric_x", "metric_y", "n", "mean_x", "mean_y", corr.alias("correlation"))


def listings_in_location(serving: DataFrame, city: str, neighborhood: str) -> DataFrame:
    """Serving rows of one place, matched ignoring case and outer white space."""
    from propwise.functions import norm
    cond = (norm("city") == norm(F.lit(city))) & (norm("neighborhood") == norm(F.lit(neighborhood)))
    return serving.where(cond).select("listing_id", "city", "neighborhood", "price", "price_per_sqft")


def distinct_domains(serving: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct cities, neighborhoods per city, types and geocoding locations."""
    from propwise.functions import norm
    null = F.lit(None).cast("string")
    cities = serving.where(F.col("city").isNotNull()).select(
        F.lit("city").alias("domain"), F.col("city"), F.col("city").alias("value"))
    hoods = _non_null(serving, KEYS).select(
        F.lit("neighborhood").alias("domain"), "city", F.col("neighborhood").alias("value"))
    types = serving.select(F.lit("type").alias("domain"), null.alias("city"), F.col("type").alias("value"))
    locs = listings.select(F.lit("location").alias("domain"), null.alias("city"),
                           norm("neighborhood").alias("value")).where(F.col("value").isNotNull())
    return cities.unionByName(hoods).unionByName(types).unionByName(locs).distinct()
