"""The documents nearest to each report centre, for places where no fixed radius fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrends.functions.geo import EARTH_RADIUS_KM, haversine_km
from geotrends.operators.nearby import join_places, place_reason, point_cell, with_point
from geotrends.session import shared_dir

WHOLE_EARTH_KM = math.pi * EARTH_RADIUS_KM + 1
CELL_REACH_KM = 80.0  # no point of a 1-degree cell is farther from its middle


def first_radius(points: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``centres`` with ``km``: a radius that very likely holds ``k`` docids, from counts per grid cell.

    There are at most 64,800 cells, however many documents.
    """
    counts = points.groupBy(point_cell(F.col("lat"), F.col("lon")).alias("cell")).agg(F.approx_count_distinct("docid").alias("n"))
    middle_lat, middle_lon = F.floor(F.col("cell") / 360) - 89.5, F.col("cell") % 360 - 179.5
    reach = haversine_km(middle_lat, middle_lon, F.col("lat"), F.col("lon")) + CELL_REACH_KM
    near_first = Window.partitionBy("place_id").orderBy("reach").rowsBetween(Window.unboundedPreceding, 0)
    reached = (counts.crossJoin(F.broadcast(centres)).select("place_id", "n", reach.alias("reach"))
               .withColumn("held", F.sum("n").over(near_first)).where(F.col("held") >= 1.2 * k + 2))
    found = reached.groupBy("place_id").agg(F.min("reach").alias("km"))
    return centres.join(found, "place_id", "left").na.fill({"km": WHOLE_EARTH_KM})


def nearest_docs_per_place(docs: DataFrame, places: DataFrame, k: int = 40) -> DataFrame:
    """``place_id, rank, docid, distance_km``: the ``k`` docids nearest to every valid centre.

    A docid stored several times counts at its smallest distance. Distances are rounded to six
    decimals; of equal ones the smaller docid comes first. Documents are joined with the grid
    cells around each centre. A centre whose circle holds too few of them is searched again in
    a larger one; once ``k`` lie in the circle, nothing outside can be nearer.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    points = with_point(docs.select("docid", "location")).where("lat IS NOT NULL").select("docid", "lat", "lon")
    centres = places.where(place_reason(F.col("lat"), F.col("lon"), F.lit(0.0)).isNull()).select("place_id", "lat", "lon")
    open_centres = first_radius(points, centres, k).checkpoint()
    nearest_first = Window.partitionBy("place_id").orderBy("distance_km", "docid")
    done = None
    while not open_centres.isEmpty():
        found = (join_places(points, open_centres).groupBy("place_id", "docid")
                 .agg(F.min(F.round("distance_km", 6)).alias("distance_km"))
                 .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).checkpoint())
        # A distance on the circle itself could be equal, once rounded, to one outside.
        full = found.where(F.col("rank") == k).select("place_id", F.col("distance_km").alias("farthest"))
        settled = (open_centres.join(full, "place_id", "left")
                   .where((F.col("km") >= WHOLE_EARTH_KM) | (F.col("farthest") < F.col("km") - 1e-5)).select("place_id"))
        ready = found.join(settled, "place_id", "left_semi")
        done = ready if done is None else done.unionByName(ready)
        open_centres = (open_centres.join(settled, "place_id", "left_anti")
                        .withColumn("km", F.least(4 * F.col("km"), F.lit(WHOLE_EARTH_KM))).checkpoint())
    if done is None:
        return spark.createDataFrame([], "place_id long, rank int, docid string, distance_km double")
    return done.select("place_id", "rank", "docid", "distance_km")
