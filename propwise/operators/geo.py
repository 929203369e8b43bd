"""Geocoding against a gazetteer, and points of interest within a radius.

The radius search is an equi-join on grid cells followed by an exact
haversine filter. POIs are bucketed once into cells of one radius in
latitude; the longitude width of a cell grows with the band's latitude so
that a cell stays about one radius wide. Each location enumerates exactly the
cells its search circle can touch (including across the antimeridian), so
the join never forms all pairs and the result equals a brute-force search.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwise.functions import EARTH_RADIUS_M, haversine_m, norm

RADIUS_M = 1000.0

# Amenity tag weights for the neighborhood amenity score; lookup is exact.
AMENITY_WEIGHTS = {
    "school": 3, "hospital": 3,
    "place_of_worship": 2, "marketplace": 2, "bank": 2, "park": 2, "pharmacy": 2, "bus_station": 2,
    "restaurant": 1, "cafe": 1,
}


def best_locations(gazetteer: DataFrame) -> DataFrame:
    """Best gazetteer candidate per normalized (city, neighborhood) key."""
    order = F.struct("match_rank", "place_id")
    rec = F.struct("place_id", "latitude", "longitude")
    return (gazetteer.select(norm("city").alias("city"), norm("neighborhood").alias("neighborhood"),
                             "match_rank", "place_id", "latitude", "longitude")
            .where(F.col("city").isNotNull() & F.col("neighborhood").isNotNull())
            .groupBy("city", "neighborhood").agg(F.min_by(rec, order).alias("m"))
            .select("city", "neighborhood", "m.place_id", "m.latitude", "m.longitude"))


def geocode_locations(listings: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates per distinct normalized listing location; a miss gives nulls."""
    locs = (listings.select(norm("city").alias("city"), norm("neighborhood").alias("neighborhood"))
            .where(F.col("city").isNotNull() & F.col("neighborhood").isNotNull())
            .distinct())
    return locs.join(best_locations(gazetteer), ["city", "neighborhood"], "left")


def _cell_deg(radius_m: float) -> float:
    return math.degrees(radius_m / EARTH_RADIUS_M)


def _lon_cells(band: F.Column, dlat: float) -> F.Column:
    """Number of longitude cells in a latitude band, each at least one radius wide."""
    edge = F.least(F.lit(90.0), F.greatest(F.abs(band * dlat), F.abs((band + 1) * dlat)) + dlat)
    n = F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / dlat)
    return F.greatest(F.lit(1), F.coalesce(n, F.lit(1)).cast("int"))


def _lon_cell(lon: F.Column, ncells: F.Column) -> F.Column:
    x = F.floor((lon + 180.0) / 360.0 * ncells).cast("int")
    return F.pmod(x, ncells)


def poi_cells(pois: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """POIs with their grid cell (band, lon_cell)."""
    dlat = _cell_deg(radius_m)
    band = F.floor(F.col("latitude") / dlat).cast("int")
    p = pois.withColumn("_band", band)
    return p.withColumn("_cell", _lon_cell(F.col("longitude"), _lon_cells(F.col("_band"), dlat)))


def location_cells(locations: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Every grid cell each location's search circle can touch."""
    dlat = _cell_deg(radius_m)
    eps = 1e-9
    lat, lon = F.col("latitude"), F.col("longitude")
    # Largest longitude offset of any point of the circle (spherical cap).
    reach = F.abs(lat) + dlat
    ang = math.sin(radius_m / EARTH_RADIUS_M)
    dlon = F.when(reach >= 90.0, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(ang) / F.cos(F.radians(lat))))) + eps)
    bands = F.sequence(F.floor((lat - dlat - eps) / dlat).cast("int"),
                       F.floor((lat + dlat + eps) / dlat).cast("int"))
    l = locations.withColumn("_band", F.explode(bands))
    ncells = _lon_cells(F.col("_band"), dlat)
    lo = F.floor((lon - dlon + 180.0) / 360.0 * ncells).cast("int")
    hi = F.floor((lon + dlon + 180.0) / 360.0 * ncells).cast("int")
    cells = F.when(hi - lo + 1 >= ncells, F.sequence(F.lit(0), ncells - 1)).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, ncells))))
    return l.withColumn("_cell", F.explode(cells))


def amenities_within_radius(locations: DataFrame, pois: DataFrame,
                            radius_m: float = RADIUS_M) -> DataFrame:
    """(city, neighborhood, poi_id, amenity, distance_m) for POIs within the radius."""
    lc = location_cells(locations.select("city", "neighborhood", "latitude", "longitude")
                        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
                        radius_m)
    pc = poi_cells(pois.select("poi_id", "amenity",
                               F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"))
                   .withColumnRenamed("p_lat", "latitude").withColumnRenamed("p_lon", "longitude"),
                   radius_m)
    pc = pc.select("poi_id", "amenity", F.col("latitude").alias("p_lat"),
                   F.col("longitude").alias("p_lon"), "_band", "_cell")
    pairs = lc.join(pc, ["_band", "_cell"], "inner")
    dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon"))
    return (pairs.withColumn("distance_m", dist)
            .where(F.col("distance_m") <= radius_m)
            .select("city", "neighborhood", "poi_id", "amenity", "distance_m"))


def amenity_weight(tag: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in AMENITY_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, tag), F.lit(0))


def amenity_scores(locations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Weighted amenity score per location from its POI pairs.

    Score = min(100, 2 x weight sum); below 10 it falls back to
    max(30, (3 x length of the neighborhood key) mod 70).
    """
    agg = (pairs.groupBy("city", "neighborhood")
           .agg(F.count(F.lit(1)).alias("n_pois"),
                F.sum(amenity_weight(F.col("amenity"))).cast("bigint").alias("weight_sum")))
    out = locations.select("city", "neighborhood").join(agg, ["city", "neighborhood"], "left")
    out = out.fillna(0, subset=["n_pois", "weight_sum"])
    raw = F.least(F.lit(100), F.col("weight_sum") * 2)
    fallback = F.greatest(F.lit(30), F.pmod(F.length("neighborhood") * 3, F.lit(70)))
    score = F.when(raw < 10, fallback).otherwise(raw).cast("int")
    return out.select("city", "neighborhood", F.col("n_pois").cast("bigint").alias("n_pois"),
                      "weight_sum", score.alias("amenity_score"))
