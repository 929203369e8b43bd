"""Monthly price index per city from repeated prices of the same properties.

Medians of all listings also move when other kinds of homes come on the market.
Here only changes of a property's own price count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwise.functions import norm

#: Prices that change by more than this factor from one scrape to the next are typing errors.
GREATEST_CHANGE = 2.0


def repeated_prices(listings: DataFrame) -> DataFrame:
    """(city, start, end, change): each property's last price of a month and its next one, as a logarithm; months count from year 0."""
    month = F.year("scraped_at") * 12 + F.month("scraped_at") - 1
    usable = (listings.where("property_id is not null and city is not null and price > 0")
              .select(norm("city").alias("city"), "property_id", month.alias("start"), "price", "scraped_at", "listing_id"))
    monthly = usable.groupBy("city", "property_id", "start").agg(F.max_by("price", F.struct("scraped_at", "listing_id")).alias("price"))
    later = Window.partitionBy("city", "property_id").orderBy("start")
    ratio = F.col("next") / F.col("price")
    return (monthly.withColumns({"end": F.lead("start").over(later), "next": F.lead("price").over(later)})
            .where(ratio.between(1 / GREATEST_CHANGE, GREATEST_CHANGE)).select("city", "start", "end", F.ln(ratio).alias("change")))


def city_price_index(listings: DataFrame) -> DataFrame:
    """Index per city and month, 1 in the first of all months that pairs connect.

    The index fits all price changes by least squares of their logarithms. Spark
    adds them up per pair of months, so a city's task gets a row for each pair of months, however many listings it has.
    """
    # Defined here, so that it is sent to Python workers whole and they needn't have this package.
    def fitted(pairs: pd.DataFrame) -> pd.DataFrame:
        """Index of one city from its sums over pairs of months."""
        months, places = np.unique(pairs[["start", "end"]].to_numpy(), return_inverse=True)
        start, end = places.reshape(-1, 2).T
        n, total = pairs["n"].to_numpy(float), pairs["total"].to_numpy()
        base = np.arange(len(months))
        for _ in months:
            low = np.minimum(base[start], base[end])
            np.minimum.at(base, start, low)
            np.minimum.at(base, end, low)
        # Normal equations of the least-squares problem; the first month of each group stays at 0.
        weights, sums, counts = np.zeros((len(months), len(months))), np.zeros(len(months)), np.zeros(len(months))
        for a, b, sign in ((start, end, -1), (end, start, 1)):
            np.add.at(weights, (a, a), n)
            np.add.at(weights, (a, b), -n)
            np.add.at(sums, a, sign * total)
            np.add.at(counts, a, n)
        free = np.flatnonzero(base != np.arange(len(months)))
        index = np.zeros(len(months))
        index[free] = np.linalg.solve(weights[np.ix_(free, free)], sums[free])
        return pd.DataFrame({"city": pairs["city"].iloc[0], "month": months, "base": months[base], "price_index": np.exp(index), "n_pairs": counts.astype("int64")})

    def first_day(month: str) -> Column:
        return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))
    sums = repeated_prices(listings).groupBy("city", "start", "end").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("total"))
    return (sums.groupBy("city").applyInPandas(fitted, "city string, month long, base long, price_index double, n_pairs long")
            .select("city", first_day("month").alias("month"), first_day("base").alias("base_month"), "price_index", "n_pairs"))
