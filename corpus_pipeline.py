"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays, secrets
are blotted out, sources are mixed to target weights, and the mix is packed into
sequences of tokens. Each stage reads all that its predecessor kept. All but the
last return the columns of ``documents``; the last returns token pieces with
their places. Empty tables pass through as empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm import credentials, jaccard_join, jobs, mixing, packing, toxicity
from propwise.llm.shared import DOCUMENT_COLUMNS, open_to_workers, settled, table, word_count
from propwise.sources.workspace import new_run_dir

#: Fewer than packing alone remembers: its workers share an executor with what earlier stages hold, and keep their words afterwards.
REMEMBERED_WORDS = 250_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model from the labelled ones among them."""
    open_to_workers(spark)
    model = jobs.fitted_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.select(*DOCUMENT_COLUMNS).filter(toxicity.toxicity_score(F.col("text"), model) < jobs.TOXIC_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the row with the smallest id, and every row without near copies.

    Rows count by their own text, also where a doc_id repeats or is missing; then
    they are numbered in the order of their ids, those without one last.
    """
    open_to_workers(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    if docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        rows = docs.withColumn("row", F.col("doc_id"))
    else:
        rows = settled(docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id()))
    groups = jaccard_join.near_duplicate_components(rows.select(F.col("row").alias("doc_id"), "text"))
    copies = settled(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row")))
    return rows.join(copies, "row", "left_anti").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    candidates = credentials.secret_candidates(docs.select(*DOCUMENT_COLUMNS))
    found = credentials.with_secrets(candidates, credentials.discovery_steps(candidates))
    any_found = F.size("secrets") > 0
    return (found.withColumn("text", credentials.redacted(F.col("text"), F.col("secrets")))
            .withColumn("n_chars", F.when(any_found, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; those without words give nothing to it."""
    sized = docs.select(*DOCUMENT_COLUMNS, word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, mixing.cyclic_weights(docs, jobs.MIX_WEIGHTS), jobs.MIX_SHARE, F.xxhash64("doc_id", "text"))
    return mixing.repeated_documents(mixed).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences."""
    open_to_workers(spark)
    pieces = packing.token_pieces(docs, jobs.VOCABULARY, jobs.SEQUENCE_TOKENS, remembered=REMEMBERED_WORDS)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is stored below the checkpoint folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
