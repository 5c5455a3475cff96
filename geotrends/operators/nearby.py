"""Radius filters around one centre and the join of points with many report centres.

One centre: a padded latitude/longitude box (plain comparisons) runs first and the exact
haversine distance only on rows inside it.

Many centres: rather than pairing every row with every centre, each centre is expanded
to the 1-degree grid cells its box touches and each point is given its own cell, so the
join is an equi-join on the cell followed by the exact distance test. A centre covers at
most 180 x 360 cells, so the cell table is bounded by the number of centres alone; it is
broadcast when its measured row count is under a limit, otherwise Spark shuffles both
sides and adaptive execution splits a hot cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions.geo import (
    BOX_PAD_DEG,
    EARTH_RADIUS_KM,
    box_predicate,
    haversine_km,
    loose_lat_lon,
    parse_location,
    radius_box,
    usable_point,
)

# Cell rows above which the centre side is shuffled instead of broadcast.
BROADCAST_CELL_LIMIT = 2_000_000


# Columns a document table may store next to ``location``: the strictly parsed point
# and a flag that is true on every row written with them. Files written without these
# columns read the flag as null, and their rows fall back to parsing the text.
POINT_COLUMNS = ("lat", "lon", "point_parsed")


def has_point_columns(docs: DataFrame) -> bool:
    """True when the table stores the parsed point next to the location."""
    return set(POINT_COLUMNS) <= set(docs.columns)


def point_columns(location: Column) -> list[Column]:
    """The stored point columns for a location text."""
    point = parse_location(location)
    return [point["lat"].alias("lat"), point["lon"].alias("lon"), F.lit(True).alias("point_parsed")]


def _point_of(docs: DataFrame, location: str) -> tuple[Column, Column]:
    text = parse_location(F.col(location))
    if not has_point_columns(docs):
        return text["lat"], text["lon"]
    unparsed = F.col("point_parsed").isNull()
    return (F.when(unparsed, text["lat"]).otherwise(F.col("lat")),
            F.when(unparsed, text["lon"]).otherwise(F.col("lon")))


def with_point(docs: DataFrame, location: str = "location") -> DataFrame:
    """Sets ``lat``/``lon`` to the strictly parsed point of the location (null if none).

    Stored point columns are used where present and parsed from the text elsewhere.
    """
    lat, lon = _point_of(docs, location)
    return docs.withColumns({"lat": lat, "lon": lon})


def near_docs(docs: DataFrame, lat0: float, lon0: float, km: float,
              location: str = "location", query: Column | None = None) -> DataFrame:
    """Stored documents whose location lies within ``km`` of (lat0, lon0), inclusive.

    ``query`` is an extra predicate under the radius filter; the default matches all.
    On a table that stores the parsed point, the box on ``lat``/``lon`` (or a missing
    ``point_parsed`` flag) reaches the Parquet scan, which skips row groups and files
    outside it; otherwise the box runs on a cheap parse of the text first.
    """
    if query is not None:
        docs = docs.where(query)
    box = radius_box(lat0, lon0, km)
    if has_point_columns(docs):
        candidates = docs.where(box_predicate(F.col("lat"), F.col("lon"), box) | F.col("point_parsed").isNull())
        lat, lon = _point_of(docs, location)
        return candidates.where(lat.isNotNull() & (haversine_km(lat, lon, lat0, lon0) <= km))
    loc = F.col(location)
    loose_lat, loose_lon = loose_lat_lon(loc)
    point = parse_location(loc)
    distance = haversine_km(point["lat"], point["lon"], lat0, lon0)
    return docs.where(box_predicate(loose_lat, loose_lon, box) & point.isNotNull() & (distance <= km))


def near_statuses(statuses: DataFrame, lat0: float, lon0: float, km: float) -> DataFrame:
    """Statuses with a usable point within ``km`` of (lat0, lon0).

    The box is written on ``geo.lat``/``geo.lon`` so it reaches the Parquet scan as
    pushed filters on the nested fields.
    """
    box = radius_box(lat0, lon0, km)
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    return statuses.where(
        box_predicate(lat, lon, box) & usable_point(F.col("geo"))
        & (haversine_km(lat, lon, lat0, lon0) <= km)
    )


def place_reason(lat: Column, lon: Column, km: Column) -> Column:
    """First rule a centre breaks: bad_lat, bad_lon, bad_km; null when valid."""
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))

    return (
        F.when(~(finite(lat) & lat.between(-90.0, 90.0)), F.lit("bad_lat"))
        .when(~(finite(lon) & lon.between(-180.0, 180.0)), F.lit("bad_lon"))
        .when(~(finite(km) & (km >= 0.0)), F.lit("bad_km"))
    )


def validate_places(places: DataFrame) -> DataFrame:
    """One row per centre: place_id, valid and the first broken rule (null when valid)."""
    reason = place_reason(F.col("lat"), F.col("lon"), F.col("km"))
    return places.select(
        "place_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_places(places: DataFrame) -> DataFrame:
    """The centres that pass every rule, as (place_id, place_lat, place_lon, km)."""
    return places.where(place_reason(F.col("lat"), F.col("lon"), F.col("km")).isNull()).select(
        "place_id", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), "km")


def point_cell(lat: Column, lon: Column) -> Column:
    """Id of the 1-degree cell holding a point; lat 90 joins the top row, lon 180 wraps."""
    lat_cell = F.least(F.floor(lat), F.lit(89)).cast("int")
    lon_cell = F.pmod(F.floor(lon).cast("int") + 180, F.lit(360))
    return (lat_cell + 90) * 360 + lon_cell


def place_cells(places: DataFrame, pad: float = BOX_PAD_DEG) -> DataFrame:
    """Every grid cell touched by each valid centre's box (see ``radius_box``)."""
    lat, lon, km = F.col("place_lat"), F.col("place_lon"), F.col("km")
    delta = km / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(delta) + F.lit(pad)
    lat_lo = F.floor(F.greatest(F.lit(-90.0), lat - dlat)).cast("int")
    lat_hi = F.least(F.floor(F.least(F.lit(90.0), lat + dlat)), F.lit(89)).cast("int")
    reaches_pole = (delta >= F.lit(math.pi / 2)) | (F.abs(F.radians(lat)) + delta >= F.lit(math.pi / 2))
    ratio = F.least(F.lit(1.0), F.sin(delta) / F.cos(F.radians(lat)))
    dlon = F.degrees(F.asin(ratio)) + F.lit(pad)
    lon_lo = F.floor(lon - dlon).cast("int")
    lon_hi = F.floor(lon + dlon).cast("int")
    every_lon = reaches_pole | (lon_hi - lon_lo >= F.lit(359))
    lon_cells = F.when(every_lon, F.sequence(F.lit(-180), F.lit(179))).otherwise(F.sequence(lon_lo, lon_hi))
    return (
        places.select("*", F.explode(F.sequence(lat_lo, lat_hi)).alias("_lat_cell"))
        .select("*", F.explode(lon_cells).alias("_lon_cell"))
        .select(
            "place_id", "place_lat", "place_lon", "km",
            ((F.col("_lat_cell") + 90) * 360 + F.pmod(F.col("_lon_cell") + 180, F.lit(360))).alias("cell"),
        )
    )


def join_places(points: DataFrame, places: DataFrame, lat: str = "lat", lon: str = "lon",
                broadcast_limit: int = BROADCAST_CELL_LIMIT) -> DataFrame:
    """Pairs each point row with every valid centre whose radius contains it.

    ``points`` needs numeric ``lat``/``lon`` columns already checked as a point (null
    when none); ``places`` is the raw centre table. Adds place_id and distance_km.
    """
    cells = place_cells(valid_places(places))
    n_cells = cells.count()  # the centre table is small; this bounds the broadcast
    if n_cells <= broadcast_limit:
        cells = F.broadcast(cells)
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumn(
        "_cell", point_cell(F.col(lat), F.col(lon)))
    joined = located.join(cells, located["_cell"] == cells["cell"], "inner")
    distance = haversine_km(F.col(lat), F.col(lon), F.col("place_lat"), F.col("place_lon"))
    return (
        joined.withColumn("distance_km", distance)
        .where(F.col("distance_km") <= F.col("km"))
        .drop("_cell", "cell", "place_lat", "place_lon", "km")
    )


def docs_near_places(docs: DataFrame, places: DataFrame,
                     broadcast_limit: int = BROADCAST_CELL_LIMIT) -> DataFrame:
    """Stored documents paired with the valid centres whose radius contains them."""
    return join_places(with_point(docs), places, broadcast_limit=broadcast_limit).drop("lat", "lon")


def statuses_near_places(statuses: DataFrame, places: DataFrame,
                         broadcast_limit: int = BROADCAST_CELL_LIMIT) -> DataFrame:
    """Statuses with a usable point paired with the centres whose radius contains them."""
    usable = usable_point(F.col("geo"))
    located = statuses.withColumn("lat", F.when(usable, F.col("geo.lat"))).withColumn(
        "lon", F.when(usable, F.col("geo.lon")))
    return join_places(located, places, broadcast_limit=broadcast_limit).drop("lat", "lon")
