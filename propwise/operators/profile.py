"""Data-quality profiles: numeric summaries and rule audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import safe_div, size_mid
from propwise.operators.quantiles import grouped_quantiles

PROFILE_COLUMNS = ["beds", "baths", "price", "temperature", "humidity"]


def _stack(df: DataFrame, columns) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("s")).select("s.column", "s.v")


def profile_numeric(df: DataFrame, columns=PROFILE_COLUMNS, exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    spark = df.sparkSession
    s = _stack(df, columns)
    basic = s.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    if exact:
        q = grouped_quantiles(s, ["column"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
        q = q.select("column", "q25", "q50", "q75")
    else:
        pa = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
        q = s.groupBy("column").agg(pa.alias("_q")).select(
            "column", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    return (F.broadcast(names).join(basic, "column", "left").join(q, "column", "left")
            .select("column", F.lit("double").alias("type"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


AUDIT_RULES = {
    "price_over_1e8": lambda: F.col("price") > 1e8,
    "temperature_out_of_range": lambda: (F.col("temperature") < 10) | (F.col("temperature") > 50),
    "humidity_out_of_range": lambda: (F.col("humidity") < 0) | (F.col("humidity") > 100),
    "sqft_per_bed_below_10": lambda: F.col("sqft_per_bed") < 10,
}


def quality_audit(merged: DataFrame) -> DataFrame:
    """One row per listing and implausibility rule that holds; nothing is removed."""
    d = merged.withColumn("sqft_per_bed", safe_div(size_mid("size"), F.col("beds")))
    hits = F.array_compact(F.array(*[F.when(rule(), F.lit(name)) for name, rule in AUDIT_RULES.items()]))
    return d.select("listing_id", F.explode(hits).alias("rule"))
