"""Sequential IQR outlier passes.

Each pass takes its quartiles from the survivors of the previous pass. The
two fences of a pass are two numbers: they are computed by a distributed
aggregate, brought back as literals and applied as a plain filter, so the
plan of pass three does not contain the plans of passes one and two again.
The parsed columns are stored first, so no pass parses the size texts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import safe_div, size_num
from propwise.operators.quantiles import grouped_quantiles
from propwise.sources.stages import settled

PASSES = ("price", "size", "price_per_sqft")
APPROX_ACCURACY = 10000


def with_outlier_columns(listings: DataFrame) -> DataFrame:
    """Adds ``size`` (first number of the size text) and ``price_per_sqft``."""
    size = size_num("size")
    return (listings.withColumn("size_text", F.col("size"))
            .withColumn("size", size)
            .withColumn("price_per_sqft", safe_div(F.col("price"), F.col("size"))))


def _exact_quartiles(df: DataFrame, col: str):
    q = grouped_quantiles(df, [], col, {"q1": 0.25, "q3": 0.75})
    row = q.select("n_values", "q1", "q3").first()
    return (row["n_values"], row["q1"], row["q3"]) if row else (0, None, None)


def _approx_quartiles(df: DataFrame, col: str, accuracy: int):
    row = df.agg(F.count(col).alias("n"),
                 F.percentile_approx(col, [0.25, 0.75], accuracy).alias("q")).first()
    if row is None or row["q"] is None:
        return (row["n"] if row else 0, None, None)
    return row["n"], row["q"][0], row["q"][1]


def iqr_passes(df: DataFrame, columns=PASSES, k: float = 1.5, exact: bool = True,
               accuracy: int = APPROX_ACCURACY):
    """Apply the passes; returns (survivors, list of per-pass summaries)."""
    current = df
    report = []
    for i, col in enumerate(columns, start=1):
        n_in = None
        if exact:
            n_vals, q1, q3 = _exact_quartiles(current, col)
        else:
            n_vals, q1, q3 = _approx_quartiles(current, col, accuracy)
        if q1 is None:
            lower = upper = None
            current = current.where(F.lit(False))
        else:
            lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            current = current.where(F.col(col).between(F.lit(lower), F.lit(upper)))
        report.append({"pass": i, "column": col, "n_values": n_vals, "q1": q1, "q3": q3,
                       "lower": lower, "upper": upper, "n_in": n_in})
    return current, report


def iqr_outlier_filter(listings: DataFrame) -> DataFrame:
    """Listings inside the 1.5-IQR fences of price, then size, then price per sqft."""
    survivors, _ = iqr_passes(settled(with_outlier_columns(listings).select("listing_id", *PASSES)))
    return survivors.select("listing_id", "price", "size", "price_per_sqft")


def outlier_bounds(listings: DataFrame, exact: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per pass: column, rows entering, quartiles, fences and survivors."""
    spark = listings.sparkSession
    base = settled(with_outlier_columns(listings).select("listing_id", *PASSES))
    current = base
    rows = []
    for i, col in enumerate(PASSES, start=1):
        n_in = current.count()
        if exact:
            _, q1, q3 = _exact_quartiles(current, col)
        else:
            _, q1, q3 = _approx_quartiles(current, col, accuracy)
        if q1 is None:
            lower = upper = None
            current = current.where(F.lit(False))
        else:
            lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            current = current.where(F.col(col).between(F.lit(lower), F.lit(upper)))
        n_kept = current.count()
        rows.append((i, col, n_in, q1, q3, lower, upper, n_kept))
    return spark.createDataFrame(
        rows, "pass int, column string, n_in bigint, q1 double, q3 double, lower double, upper double, n_kept bigint")
