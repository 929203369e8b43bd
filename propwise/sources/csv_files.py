"""Listing CSV files: lossless export and checked ingest.

Options are chosen so text survives byte for byte: no white-space trimming,
quotes escaped by doubling, multi-line records, null written as an empty
field and empty text as a quoted empty string, and timestamps to the
microsecond.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwise.functions import finite_number
from propwise.operators.cleaning import conform_schema
from propwise.sources.tables import LISTINGS_SCHEMA

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, a quoted empty field arrives as this marker and is turned back into
# empty text, while an unquoted empty field is null.
_EMPTY_MARK = "\u2400empty\u2400"

READ_OPTIONS = {
    "emptyValue": _EMPTY_MARK,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def _typed(f: T.StructField) -> Column:
    """A text field as its type, null where it doesn't parse; a number may not end in a type letter (``12d``)."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.DoubleType):
        return finite_number(c).alias(f.name)
    return F.when(~c.rlike(r"[0-9.]\s*[dDfF]\s*$"), c.try_cast(f.dataType)).alias(f.name)


def write_listings_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header row and no index column."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_listings_csv(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Read CSV files written by :func:`write_listings_csv` with a declared schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _restore_empty(spark.read.options(**READ_OPTIONS).schema(text_schema).csv(path))
    return raw.select(*[F.col(f.name) if isinstance(f.dataType, T.StringType)
                        else _typed(f)
                        for f in schema.fields])


def _headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Normalized column names of each different header line, with the files that start with it."""
    lines = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
             .where(F.col("_metadata.file_block_start") == 0).withColumn("nth", F.monotonically_increasing_id()))
    headers = (lines.groupBy("file").agg(F.min_by("value", "nth").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    return [([n.strip().lower() or f"_c{i}" for i, n in enumerate(next(csv.reader([r["header"]]), []))], r["files"])
            for r in headers]


def ingest_listings_csv(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA) -> DataFrame:
    """Typed listing rows from CSV files whose headers may vary in case, spacing and column order.

    Each file's columns are mapped by its own header, normalized (stripped,
    lower-cased) and checked: a missing required column in any file fails the
    job before anything is written. Fields are read as text and converted per
    column; a field that does not parse as its type becomes null.
    """
    headers = _headers(spark, path) or [([], [])]
    parts = []
    for names, files in headers:
        text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        raw = spark.read.options(**READ_OPTIONS).option("enforceSchema", "true").schema(text_schema).csv(path)
        if len(headers) > 1:
            raw = raw.where(F.col("_metadata.file_path").isin(files))
        raw = _restore_empty(conform_schema(raw))
        parts.append(raw.select(*[
            F.lit(None).cast(f.dataType).alias(f.name) if f.name not in raw.columns
            else F.col(f.name) if isinstance(f.dataType, T.StringType) else _typed(f)
            for f in schema.fields]))
    return reduce(DataFrame.union, parts)
