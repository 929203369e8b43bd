"""Streaming feed jobs: current weather per city and daily crime-article counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwise.functions import norm
from propwise.operators.crime import article_day
from propwise.operators.weather import decode_weather
from propwise.sources.tables import NEWS_SCHEMA, WEATHER_SCHEMA
from propwise.streaming.common import read_log, read_stream, run_to_end, start, write_batch

LATEST_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("obs_id", T.LongType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()), T.StructField("weather", T.StringType()),
])


def run_latest_weather(spark: SparkSession, source_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep each city's latest usable observation from the weather stream.

    A streaming aggregation holds, per city, the observation with the
    greatest (observed_at, obs_id) in the checkpointed state store; a late or
    redelivered observation cannot displace a newer one. Unusable payloads
    go to a quarantine log with their reason.
    """
    decoded = decode_weather(read_stream(spark, source_dir, WEATHER_SCHEMA, max_files_per_trigger))
    bad_dir = os.path.join(out_dir, "quarantine")
    good = decoded.where(F.col("problem").isNull() & F.col("city").isNotNull())
    rec = F.struct("observed_at", "obs_id", "temperature", "humidity", F.col("description").alias("weather"))
    latest = good.groupBy("city").agg(F.max_by(rec, F.struct("observed_at", "obs_id")).alias("r"))
    updates_dir = os.path.join(out_dir, "updates")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("city", "r.*"), updates_dir, batch_id)

    bad = decoded.where(F.col("problem").isNotNull()).select("obs_id", F.col("problem").alias("reason"))

    def process_bad(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, bad_dir, batch_id)

    q1 = start(latest, os.path.join(out_dir, "_checkpoint_latest"), process, available_now, output_mode="update")
    q2 = start(bad, os.path.join(out_dir, "_checkpoint_quarantine"), process_bad, available_now)
    if available_now:
        run_to_end(q1)
        run_to_end(q2)
    return q1, q2


def latest_weather_table(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_log(spark, os.path.join(out_dir, "updates"), LATEST_SCHEMA)
    rec = F.struct(*[c for c in LATEST_SCHEMA.fieldNames() if c != "city"])
    return (log.groupBy("city").agg(F.max_by(rec, F.struct("observed_at", "obs_id")).alias("r"))
            .select("city", "r.*"))


COUNT_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("neighborhood", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("n_articles", T.LongType()),
])


def run_crime_daily_counts(spark: SparkSession, source_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Distinct articles per (city, neighborhood, publication day) from the news stream.

    Redeliveries are dropped by article id in the checkpointed state, then
    counts are kept per day in state and each batch logs the counts it
    changed. Counts only grow, so the newest logged count of a day is its
    total; articles count however late they arrive.
    """
    a = read_stream(spark, source_dir, NEWS_SCHEMA, max_files_per_trigger)
    a = a.select(norm("city").alias("city"), norm("neighborhood").alias("neighborhood"),
                 article_day(F.col("published_at")).alias("day"), "article_id")
    a = a.where(F.col("city").isNotNull() & F.col("day").isNotNull()).dropDuplicates(["article_id"])
    counts = a.groupBy("city", "neighborhood", "day").agg(F.count(F.lit(1)).alias("n_articles"))
    updates_dir = os.path.join(out_dir, "updates")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_dir, batch_id)

    q = start(counts, os.path.join(out_dir, "_checkpoint"), process, available_now, output_mode="update")
    if available_now:
        run_to_end(q)
    return q


def crime_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    log = read_log(spark, os.path.join(out_dir, "updates"), COUNT_SCHEMA)
    return log.groupBy("city", "neighborhood", "day").agg(F.max("n_articles").alias("n_articles"))
