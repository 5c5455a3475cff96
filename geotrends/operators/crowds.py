"""How many documents lie within a radius of each of many points, without listing pairs.

The globe is cut into blocks of space. Spark brings every block's points together with those in
reach of the block, so a point moves a few times, however many neighbours it has. Inside a
block the others are sorted into strips; a circle covers one range of each strip, which running
totals count, and only points close to the circle's edge are measured.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrends.functions.geo import EARTH_RADIUS_KM

MOST_POINTS = 500_000  # a block with more points in reach is counted in parts
MEASURED_AT_ONCE = 1_000_000  # distances held in memory
SLACK = 1e-6  # km; wider than any rounding


def chord_km(km: float) -> float:
    """The straight line between two points that are ``km`` apart on the globe."""
    return 2 * EARTH_RADIUS_KM * math.sin(km / 2 / EARTH_RADIUS_KM)


def place(lat: Column, lon: Column, edge: float) -> dict[str, Column]:
    """Coordinates in space, from the middle of the globe, in units of ``edge`` km."""
    phi, theta = F.radians(lat), F.radians(lon)
    unit = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    return {k: EARTH_RADIUS_KM / edge * v for k, v in unit.items()}


def shifts() -> Column:
    """Steps from a block to itself and its 26 neighbours."""
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip("xyz", (x, y, z))])
                     for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])


def crowded(points: DataFrame, km: float, least: int, most_points: int = MOST_POINTS) -> DataFrame:
    """``lat, lon, n, crowd`` of the ``points`` (``lat, lon, n``, each place once) with a crowd of ``least`` or more.

    A point's crowd is the sum of ``n`` over all points within ``km`` of it, itself included.
    """
    edge, reach = 2 * km, chord_km(km)
    placed = points.select("lat", "lon", "n", F.struct(*[v.alias(k) for k, v in place(F.col("lat"), F.col("lon"), edge).items()]).alias("at"))
    near = placed.withColumn("shift", F.explode(shifts())).withColumn(
        "block", F.struct(*[(F.floor(F.col("at")[k]) + F.col("shift")[k]).alias(k) for k in "xyz"]))
    gaps = [F.greatest(F.col("block")[k] - F.col("at")[k], F.col("at")[k] - F.col("block")[k] - 1, F.lit(0.0)) for k in "xyz"]
    near = (near.where(sum((g * g for g in gaps), F.lit(0.0)) <= ((reach + SLACK) / edge) ** 2)
            .select("block", "lat", "lon", "n", F.expr("shift.x = 0 AND shift.y = 0 AND shift.z = 0").alias("own")))
    blocks = (near.groupBy("block").agg(F.sum("n").alias("at_most"), F.max("own").alias("any_own"), F.count(F.lit(1)).alias("held"))
              .where(F.col("any_own") & (F.col("at_most") >= least))
              .select("block", F.ceil(F.col("held") / most_points).cast("int").alias("parts")))

    # Each part of a block's own points meets each part of the points in reach.
    part = F.pmod(F.xxhash64("lat", "lon"), F.col("parts")).cast("int")
    parts = F.sequence(F.lit(0), F.col("parts") - 1)

    def role(centre: Column, other: Column, counts: bool) -> Column:
        return F.struct(centre.alias("centres"), other.alias("others"), F.lit(counts).alias("is_centre"))

    roles = F.concat(F.transform(parts, lambda i: role(i, part, False)),
                     F.when(F.col("own"), F.transform(parts, lambda j: role(part, j, True))).otherwise(F.array().cast("array<struct<centres:int,others:int,is_centre:boolean>>")))
    met = near.join(blocks, "block").select("block", "lat", "lon", "n", F.explode(roles).alias("role")).select("block", "role.*", "lat", "lon", "n")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        centre = rows["is_centre"].to_numpy()
        centres, others = rows.loc[centre, ["lat", "lon", "n"]], rows[~centre]
        return centres.assign(crowd=within(_in_space(centres), _in_space(others), others["n"].to_numpy(), reach))

    counted = met.groupBy("block", "centres", "others").applyInPandas(count, "lat double, lon double, n long, crowd long")
    return counted.groupBy("lat", "lon", "n").agg(F.sum("crowd").alias("crowd")).where(F.col("crowd") >= least)


def _in_space(rows: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
    return EARTH_RADIUS_KM * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def within(centres: np.ndarray, others: np.ndarray, n: np.ndarray, reach: float) -> np.ndarray:
    """For each of ``centres`` the sum of ``n`` over ``others`` at most ``reach`` away; both are 3 rows of coordinates."""
    crowd = np.zeros(centres.shape[1], np.int64)
    if not crowd.size or not n.size:
        return crowd
    # Seen from above the first centre, the ground is nearly flat: u and v run along it.
    axes = np.linalg.svd(centres[:, :1].T)[2]
    (up, u, v), (up0, u0, v0) = axes @ others, axes @ centres
    bent = max(up.max(), up0.max()) - min(up.min(), up0.min())

    # Strips hold equally many points, so that they are narrow where points are many.
    strips = min(n.size, 1 + int(math.sqrt(n.size) / 2))
    strip = np.empty(n.size, np.int64)
    strip[np.argsort(v)] = np.arange(n.size) * strips // n.size
    order = np.lexsort((u, strip))
    others, n, strip, u, v = others[:, order], n[order], strip[order], u[order], v[order]
    first = np.searchsorted(strip, np.arange(strips))
    low, high = np.minimum.reduceat(v, first), np.maximum.reduceat(v, first)
    left = min(u.min(), u0.min()) - reach
    width = max(u.max(), u0.max()) + reach - left + 1
    keys, starts = strip * width + (u - left), np.arange(strips) * width - left
    total = np.concatenate([[0], np.cumsum(n)])

    step = max(1, 200_000 // strips)
    for at in range(0, crowd.size, step):
        x, y = u0[at:at + step, None], v0[at:at + step, None]
        nearest = np.maximum(np.maximum(low - y, y - high), 0)
        who, where = np.nonzero(nearest <= reach + SLACK)
        y, middle = y[who, 0], starts[where] + x[who, 0]
        farthest = np.maximum(np.abs(low[where] - y), np.abs(high[where] - y))
        outer = np.sqrt(np.maximum((reach + SLACK) ** 2 - nearest[who, where] ** 2, 0)) + SLACK
        inner = np.maximum(np.sqrt(np.maximum(max(reach - SLACK, 0) ** 2 - bent ** 2 - farthest ** 2, 0)) - SLACK, 0)
        a, b, c, d = (np.searchsorted(keys, middle + r) for r in (-outer, -inner, inner, outer))
        sums = np.bincount(who, total[c] - total[b], len(x))

        # What lies between the inner and the outer range is measured.
        who, begin, size = np.concatenate([who, who]), np.concatenate([a, c]), np.concatenate([b - a, d - c])
        ends = np.cumsum(size)
        cuts = np.searchsorted(ends, np.arange(MEASURED_AT_ONCE, ends[-1] if ends.size else 0, MEASURED_AT_ONCE))
        for some in np.split(np.arange(size.size), cuts):
            k = size[some]
            one = np.repeat(who[some], k)
            other = np.repeat(begin[some] - np.cumsum(k) + k, k) + np.arange(k.sum())
            apart = sum((others[i, other] - centres[i, at + one]) ** 2 for i in range(3))
            sums += np.bincount(one, np.where(apart <= reach ** 2, n[other], 0), len(x))
        crowd[at:at + step] = sums
    return crowd
