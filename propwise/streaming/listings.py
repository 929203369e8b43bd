"""Streaming listing jobs: the current-listing upsert and the quarantine split."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators.cleaning import current_listings, split_quarantine
from propwise.sources.tables import LISTINGS_SCHEMA
from propwise.streaming.common import read_log, read_stream, run_to_end, start, write_batch


#: Records of the update log that one task brings together by property, about.
RECORDS_PER_TASK = 200_000


def run_listing_upsert(spark: SparkSession, source_dir: str, out_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Upsert every batch of scraped records into the current listing table.

    Each batch is first reduced to its newest record per property and written
    as the batch's partition of the update log. The current table is the
    newest record per property over the log (:func:`current_table`); a late,
    older record can never win there, and a replayed batch rewrites only its
    own partition, so reruns change nothing.
    """
    updates = os.path.join(out_dir, "updates")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_listings(batch), updates, batch_id)

    stream = read_stream(spark, source_dir, LISTINGS_SCHEMA, max_files_per_trigger)
    q = start(stream, os.path.join(out_dir, "_checkpoint"), process, available_now, name=None)
    if available_now:
        run_to_end(q)
    return q


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest record of each property in the log.

    A long log is dealt out to as many more tasks. No property has more records there than there were batches.
    """
    log = read_log(spark, os.path.join(out_dir, "updates"), LISTINGS_SCHEMA).select(*LISTINGS_SCHEMA.fieldNames())
    tasks = -(-log.count() // RECORDS_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        log = log.repartition(tasks, "property_id")
    return current_listings(log)


def run_listing_quarantine(spark: SparkSession, source_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append complete records to the clean table and incomplete ones, with reasons, to the quarantine."""
    clean_dir, bad_dir = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        kept, bad = split_quarantine(batch)
        write_batch(kept, clean_dir, batch_id)
        write_batch(bad, bad_dir, batch_id)
        batch.unpersist()

    stream = read_stream(spark, source_dir, LISTINGS_SCHEMA, max_files_per_trigger)
    q = start(stream, os.path.join(out_dir, "_checkpoint"), process, available_now)
    if available_now:
        run_to_end(q)
    return q


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType(LISTINGS_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    log = read_log(spark, os.path.join(out_dir, "quarantine"), schema)
    return log.select("listing_id", F.explode("reasons").alias("reason"))


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, os.path.join(out_dir, "clean"), LISTINGS_SCHEMA).select(*LISTINGS_SCHEMA.fieldNames())
