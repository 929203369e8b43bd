"""Valuation jobs: crime and amenity scores, context, model training and valuation."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators import accuracy, comparables, crime, features, geo, model, valuation
from propwise.plans.common import current_serving, latest_weather, serving
from propwise.sources.stages import built_once, read_stage, settled, side_by_side, write_stage
from propwise.sources.tables import Tables, table_path
from propwise.sources.workspace import new_run_dir

VALUE_COLUMNS = ["base_price", "final_price", "final_price_per_sqft", "base_value",
                 "neighborhood_premium", "amenities_value"]


def crime_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crime.crime_scores(Tables(spark, tables_dir).news)


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.best_locations(Tables(spark, tables_dir).gazetteer)


def amenities_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.amenities_within_radius(_locations(spark, tables_dir), Tables(spark, tables_dir).pois)


def amenity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    locs = _locations(spark, tables_dir)
    pairs = geo.amenities_within_radius(locs, Tables(spark, tables_dir).pois)
    return geo.amenity_scores(locs, pairs)


LOOKUP_TABLES = ["listings_raw", "weather_raw", "news_articles", "gazetteer", "pois"]


def lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """What requests are valued against, per place: built once for each state of the input tables."""
    def build(folder: str) -> None:
        t = Tables(spark, tables_dir)
        served, weather = side_by_side(spark, lambda: serving(spark, tables_dir, rank=True), lambda: latest_weather(spark, tables_dir))
        made = valuation.context_lookups(served, crime.crime_scores(t.news), crime.news_cities(t.news), amenity_scores(spark, tables_dir), weather)
        side_by_side(spark, *(partial(df.write.parquet, os.path.join(folder, name)) for name, df in made.items()))
    folder = built_once(spark, "place_context", [table_path(tables_dir, n) for n in LOOKUP_TABLES], build)
    return {name: spark.read.parquet(os.path.join(folder, name)) for name in valuation.LOOKUPS}


def _context(spark: SparkSession, tables_dir: str, requests: DataFrame, lk=None) -> DataFrame:
    return valuation.apply_context(requests, lk or lookups(spark, tables_dir))


def valuation_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _context(spark, tables_dir, Tables(spark, tables_dir).requests)
    return ctx.select("request_id", *valuation.CONTEXT_COLUMNS)


def comparable_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten current listings nearest in size to each request, of its city, neighborhood and type."""
    return comparables.comparable_listings(Tables(spark, tables_dir).requests, current_serving(spark, tables_dir))


def neighborhood_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard per qualifying neighborhood, valued like a request for that place."""
    from propwise.operators.market import neighborhood_stats
    stats = neighborhood_stats(serving(spark, tables_dir))
    places = stats.select("city", "neighborhood", F.col("n_listings").alias("group_rows"))
    ctx = _context(spark, tables_dir, places)
    return ctx.select("city", "neighborhood", F.col("comparable_count"), "neighborhood_rank", "crime_score",
                      "amenity_score", "safety_score", "risk_label", "investment_score")


def stand_in_valuations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valuation arithmetic on a stand-in base price (size x local median price per sqft)."""
    t = Tables(spark, tables_dir)
    lk = lookups(spark, tables_dir)
    ctx = _context(spark, tables_dir, t.requests, lk)
    based = valuation.stand_in_base_price(ctx, lk)
    return valuation.adjust_valuation(based).select("request_id", *VALUE_COLUMNS)


def train_test_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.train_test_assignment(features.model_rows(serving(spark, tables_dir, rank=True)))


def encode_listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.encode_listing_features(features.model_rows(serving(spark, tables_dir, rank=True)))


def model_paths(folder: str) -> dict[str, str]:
    return {"model": os.path.join(folder, "price_model"), "metrics": os.path.join(folder, "model_metrics"), "rows": os.path.join(folder, "model_rows")}


def train_model(spark: SparkSession, tables_dir: str, out_dir: str, num_trees: int = model.NUM_TREES,
                max_depth: int = model.MAX_DEPTH) -> dict[str, str]:
    """Fit the forest with its encoders, save it, and write the metrics table.

    The model rows are written as a stage first: training makes many passes
    over them, and reading a stage keeps those passes off the raw tables.
    """
    paths = model_paths(out_dir)
    write_stage(features.model_rows(serving(spark, tables_dir, rank=True)), paths["rows"])
    rows = read_stage(spark, paths["rows"])
    fitted = model.fit_price_model(rows, num_trees=num_trees, max_depth=max_depth)
    fitted.save(paths["model"])
    write_stage(model.evaluate(fitted, rows), paths["metrics"])
    return paths


def trained_model(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Paths of the model trained on the present listings; later applications load it instead of training."""
    folder = built_once(spark, "price_model", [table_path(tables_dir, "listings_raw")], lambda out: train_model(spark, tables_dir, out))
    return model_paths(folder)


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stage(spark, trained_model(spark, tables_dir)["metrics"])


def lookups_and_model(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], model.PriceModel]:
    """All that valuations need. What isn't stored yet is built side by side, from the same serving table."""
    serving(spark, tables_dir)
    lk, paths = side_by_side(spark, lambda: lookups(spark, tables_dir), lambda: trained_model(spark, tables_dir))
    return lk, model.load_price_model(spark, paths["model"])


def _priced(fitted: model.PriceModel, ctx: DataFrame) -> DataFrame:
    return model.predict(fitted, valuation.model_inputs(ctx))


def predict_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    lk, fitted = lookups_and_model(spark, tables_dir)
    ctx = _context(spark, tables_dir, Tables(spark, tables_dir).requests, lk)
    return _priced(fitted, ctx).select("request_id", "neighborhood_rank", "base_price")


def value_requests(spark: SparkSession, tables_dir: str, requests: DataFrame, lk=None,
                   fitted: model.PriceModel | None = None) -> DataFrame:
    """Context, model base price and adjusted valuation of a request table."""
    if lk is None or fitted is None:
        lk, fitted = lookups_and_model(spark, tables_dir)
    priced = _priced(fitted, _context(spark, tables_dir, requests, lk))
    return valuation.adjust_valuation(priced).select(
        "request_id", *valuation.CONTEXT_COLUMNS, *VALUE_COLUMNS)


def value_properties(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value every request with the saved model and write the valuations table."""
    out = out_dir or new_run_dir(spark, "value_properties")
    path = os.path.join(out, "valuations")
    write_stage(value_requests(spark, tables_dir, Tables(spark, tables_dir).requests), path)
    return read_stage(spark, path)


def valuation_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valuations against the first later sale of each valued property.

    Writes the outcomes and, as ``accuracy``, R² and mean absolute error overall
    (null city) and per city. Only requests with a sale are valued.
    """
    out = out_dir or new_run_dir(spark, "valuation_accuracy")
    requests = Tables(spark, tables_dir).requests
    sold = settled(accuracy.first_sales(requests, Tables(spark, tables_dir).sales))
    valued = value_requests(spark, tables_dir, requests.join(sold, "request_id", "left_semi")).select("request_id", "final_price")
    write_stage(accuracy.with_errors(sold.join(valued, "request_id")), os.path.join(out, "outcomes"))
    outcomes = read_stage(spark, os.path.join(out, "outcomes"))
    write_stage(accuracy.accuracy(outcomes), os.path.join(out, "accuracy"))
    return outcomes


def appraise_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value every current listing with the saved model and write the appraisals, marking those priced well below their value."""
    listed = current_serving(spark, tables_dir).withColumn("amenities", F.lit(None).cast("array<string>"))
    lk, fitted = lookups_and_model(spark, tables_dir)
    priced = valuation.adjust_valuation(_priced(fitted, _context(spark, tables_dir, listed, lk)))
    path = os.path.join(out_dir or new_run_dir(spark, "appraise_listings"), "appraisals")
    write_stage(valuation.appraisals(priced), path)
    return read_stage(spark, path)
