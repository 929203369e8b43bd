"""Weather feed decoding, the current weather per city and weather labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import decimal_text, norm, temperature_bin, temperature_scale

NO_WEATHER = "Weather data not available"


def _field(text: F.Column, name: str, dtype: str) -> F.Column:
    """One typed field of a JSON object; a value of another JSON type gives null
    without affecting other fields (quoted NaN or Infinity are not numbers)."""
    opts = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
    return F.from_json(text, f"{name} {dtype}", opts)[name]


def decode_weather(weather: DataFrame) -> DataFrame:
    """Decode every feed row; adds the reading and a ``problem`` (null when usable).

    A payload is usable when it is valid JSON, an object, and its ``main`` is
    a non-empty object. Problems are ``invalid_json``, ``not_an_object`` and
    ``no_main``. Readings are decoded field by field, so a malformed value
    only nulls that value.
    """
    outer = F.from_json("payload", "main string, _corrupt_record string",
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    d = weather.withColumn("_j", outer).withColumn("_main", F.col("_j.main"))
    main_keys = F.expr("json_object_keys(_main)")
    top_keys = F.expr("json_object_keys(payload)")
    problem = (F.when(F.col("_j").isNull() | F.col("_j._corrupt_record").isNotNull(), F.lit("invalid_json"))
                .when(top_keys.isNull(), F.lit("not_an_object"))
                .when(main_keys.isNull() | (F.size(main_keys) == 0), F.lit("no_main")))
    first = F.try_element_at(_field(F.col("payload"), "weather", "array<struct<description: string>>"), F.lit(1))
    return d.select(
        "obs_id",
        norm("city").alias("city"),
        "observed_at",
        _field(F.col("_main"), "temp", "double").alias("temperature"),
        _field(F.col("_main"), "humidity", "double").alias("humidity"),
        first["description"].alias("description"),
        problem.alias("problem"),
    )


def weather_observations(weather: DataFrame) -> DataFrame:
    """Typed usable observations, one per obs_id (redeliveries are identical)."""
    d = decode_weather(weather.dropDuplicates(["obs_id"]))
    return d.where(F.col("problem").isNull()).drop("problem")


def weather_quarantine(weather: DataFrame) -> DataFrame:
    """obs_id and reason of every unusable payload."""
    d = decode_weather(weather.dropDuplicates(["obs_id"]))
    return d.where(F.col("problem").isNotNull()).select("obs_id", F.col("problem").alias("reason"))


def latest_weather_by_city(observations: DataFrame) -> DataFrame:
    """Latest usable observation per normalized city (greatest observed_at, then obs_id)."""
    rec = F.struct("observed_at", "obs_id", "temperature", "humidity", "description")
    order = F.struct("observed_at", "obs_id")
    return (observations.where(F.col("city").isNotNull())
            .groupBy("city").agg(F.max_by(rec, order).alias("r"))
            .select("city", "r.observed_at", "r.obs_id", "r.temperature", "r.humidity",
                    F.col("r.description").alias("weather")))


def enrich_weather(listings: DataFrame, latest: DataFrame) -> DataFrame:
    """Every listing with its city's current weather; the row count is kept.

    The weather side has one row per city. The join is a plain left equi-join;
    adaptive execution broadcasts the city table when its measured size is
    small and splits a hot city otherwise.
    """
    w = latest.select(F.col("city").alias("_wc"), "temperature", "humidity", "weather")
    l = listings.withColumn("_ck", norm("city"))
    return (l.join(w, l["_ck"] == w["_wc"], "left")
             .drop("_wc").withColumn("city", F.col("_ck")).drop("_ck"))


def weather_label(temperature: F.Column, description: F.Column) -> F.Column:
    """'<t>°C, <Description>' or the not-available text."""
    desc = F.concat(F.upper(F.substring(description, 1, 1)), F.lower(F.substring(description, 2, 1 << 30)))
    label = F.concat(decimal_text(temperature), F.lit("°C, "), desc)
    return F.when(temperature.isNull() | description.isNull(), F.lit(NO_WEATHER)).otherwise(label)


def temperature_categories(observations: DataFrame) -> DataFrame:
    """Both temperature categorizations of every observation."""
    t = F.col("temperature")
    return observations.select("obs_id", "temperature",
                               temperature_bin(t).alias("bin_category"),
                               temperature_scale(t).alias("scale_category"))


def weather_labels(cities: DataFrame, latest: DataFrame) -> DataFrame:
    """Label per city of ``cities`` (column ``city``, normalized)."""
    w = latest.select("city", "temperature", "weather")
    return (cities.join(w, "city", "left")
            .select("city", weather_label(F.col("temperature"), F.col("weather")).alias("weather_label")))
