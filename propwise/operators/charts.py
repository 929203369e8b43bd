"""Chart statistics as tables: equal-width histograms and Gaussian kernel densities.

A chart has few series. Their statistics, one row each, are broadcast, so values stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_POINTS = 200
# exp(-z^2/2) underflows to exactly 0.0 in double precision beyond this z, so
# kernel terms further than this many bandwidths away add nothing to a sum.
KERNEL_REACH = 39.0


def histograms(series: DataFrame) -> DataFrame:
    """Equal-width histogram per series of (series, v) rows.

    k = ceil(log2 n) + 1 bins from min to max; the maximum falls in bin k; a
    constant series has one bin. Empty bins are listed with n = 0. The binary
    length of n - 1 gives ceil(log2 n) without rounding errors.
    """
    v = series.where(F.col("v").isNotNull())
    st = v.groupBy("series").agg(F.count(F.lit(1)).alias("_n"), F.min("v").alias("_lo"),
                                 F.max("v").alias("_hi"))
    st = st.withColumn("_k", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                       .otherwise(F.length(F.bin(F.col("_n") - 1)) + 1))
    st = st.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_k"))
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.col("_k"), F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int") + 1))
    counts = (v.join(F.broadcast(st), "series", "inner").withColumn("bin", b.cast("int"))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = st.select("series", "_lo", "_hi", "_w", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin"))
    lower = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    upper = F.when(F.col("_w") == 0, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_w"))
    return (grid.join(counts, ["series", "bin"], "left")
            .select("series", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def density_curves(series: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per series on ``points`` evenly spaced points.

    Bandwidth h = s·n^(-1/5) (Scott's rule). Identical values are counted
    first, then each distinct value adds its kernel only to grid points within
    reach, where the term is not exactly zero, so the sum is unchanged while
    the work per value stays bounded.
    """
    v = series.where(F.col("v").isNotNull())
    st = (v.groupBy("series").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"),
                                  F.min("v").alias("_lo"), F.max("v").alias("_hi"))
          .where((F.col("_n") >= 2) & (F.col("_s") > 0)))
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    st = st.withColumn("_step", (F.col("_hi") - F.col("_lo")) / (points - 1))
    grouped = v.groupBy("series", "v").agg(F.count(F.lit(1)).alias("_m"))
    j = grouped.join(F.broadcast(st), "series", "inner")
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - F.col("_lo")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + reach - F.col("_lo")) / F.col("_step")).cast("int"))
    e = j.withColumn("point", F.explode(F.sequence(first, F.greatest(first, last))))
    e = e.where(F.col("point") <= last)
    x = F.col("_lo") + F.col("point") * F.col("_step")
    z = (x - F.col("v")) / F.col("_h")
    term = F.col("_m") * F.exp(-z * z / 2.0)
    sums = e.groupBy("series", "point").agg(F.sum(term).alias("_sum"))
    grid = st.select("series", "_n", "_h", "_lo", "_step",
                     F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm_c = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    return (grid.join(sums, ["series", "point"], "left")
            .select("series", F.col("point").cast("int"),
                    (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
                    (F.coalesce(F.col("_sum"), F.lit(0.0)) / norm_c).alias("density")))
