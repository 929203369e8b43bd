"""What the corpus operators share: table access, settled results, Arrow steps."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.sources.workspace import checkpoint_root

#: A word is a run of characters other than these six blanks.
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def open_to_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver did.

    Only matters on one machine; a cluster gets the package with ``--py-files``.
    """
    package = os.path.abspath(__file__)
    for _ in range(3):
        package = os.path.dirname(package)
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if package not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [package, known]))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    open_to_workers(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, free of its lineage.

    Later steps read the stored rows, so a lost executor repeats only what
    came after, and values that depend on how rows were dealt out stay put.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def arrow_step(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``step`` to every Arrow batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield step(batch)
    return df.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
