"""Weather feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propwise.operators import features
from propwise.plans.common import weather_merged


def prepare_weather_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.prepare_weather_features(weather_merged(spark, tables_dir))


def feature_scaling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.scaling_stats(prepare_weather_features(spark, tables_dir))


def weather_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.weather_feature_matrix(prepare_weather_features(spark, tables_dir))
