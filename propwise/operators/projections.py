"""Price per sqft of neighborhoods, carried on along its monthly trend."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import AS_OF
from propwise.operators.quantiles import grouped_quantiles

MIN_LISTINGS = 5
MIN_MONTHS = 12
MONTHS_AHEAD = 12


def price_projections(serving: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per neighborhood with more than ``MIN_LISTINGS`` rows, its price per sqft now and a year ahead.

    The trend is a straight line through the logarithms of the monthly medians,
    so prices that rise by 1% each month go on doing so. Every month weighs the
    same. Rows dated ``as_of`` or later, and months with a median of 0, don't
    count. With fewer than ``MIN_MONTHS`` months there is no projection.
    """
    keys = ["city", "neighborhood"]
    placed = serving.where("city is not null and neighborhood is not null")
    places = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MIN_LISTINGS)
    month = F.year("date") * 12 + F.month("date") - (as_of.year * 12 + as_of.month)
    dated = placed.where(F.col("date") < F.lit(as_of)).select(*keys, month.alias("_month"), "price_per_sqft")
    value = F.ln("_median")
    trends = (grouped_quantiles(dated, [*keys, "_month"], "price_per_sqft", {"_median": 0.5}).where("_median > 0")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_months"), F.regr_slope(value, F.col("_month")).alias("_slope"),
                                  F.regr_intercept(value, F.col("_month")).alias("_now")))

    def known(log_price: F.Column) -> F.Column:
        return F.when(F.col("n_months") >= MIN_MONTHS, F.exp(log_price))
    growth = MONTHS_AHEAD * F.col("_slope")
    return (places.join(trends, keys, "left").withColumn("n_months", F.coalesce("_months", F.lit(0)))
            .select(*keys, "n_months", known(F.col("_now")).alias("current_ppsf"), known(F.col("_now") + growth).alias("projected_ppsf"),
                    known(growth).alias("growth_ratio")))
