"""Advisor jobs: question intents, city mentions and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propwise.operators import advisor
from propwise.plans.common import serving
from propwise.sources.tables import Tables


def classify_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advisor.classify_questions(Tables(spark, tables_dir).questions)


def match_city_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advisor.match_city_mentions(Tables(spark, tables_dir).questions, serving(spark, tables_dir))


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return advisor.answer_questions(Tables(spark, tables_dir).questions, serving(spark, tables_dir))
