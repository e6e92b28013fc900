"""Counts of map points per web map tile, for maps that show all points at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEEPEST_ZOOM = 12
# Beyond the edge of the tile square (about 85.05 degrees), short of the poles.
LAST_LATITUDE = 89.0


def tile_of(latitude: Column, longitude: Column, zoom: int) -> tuple[Column, Column]:
    """Column and row of a point's Web Mercator tile, counted from north-west.

    Points beyond the square's edges belong to its outermost tiles."""
    n = 1 << zoom
    angle = F.radians(F.greatest(F.least(latitude, F.lit(LAST_LATITUDE)), F.lit(-LAST_LATITUDE)))
    x = (longitude + 180) / 360 * n
    y = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2 * n
    inside = lambda at: F.greatest(F.least(F.floor(at), F.lit(n - 1)), F.lit(0)).cast("int")
    return inside(x), inside(y)


def tile_counts(documents: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """zoom, tile_x, tile_y and points for every tile with points, from zoom 0 to ``deepest``.

    Points are counted once, on the deepest tiles; each of these adds its count
    to the tiles above it, whose numbers are its own without the last bits."""
    x, y = tile_of(F.col("location.lat"), F.col("location.lon"), deepest)
    points = documents.where(F.col("location").isNotNull()).groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("points"))
    above = lambda at, zoom: F.shiftright(at, deepest - zoom)
    tiles = F.array(
        *(F.struct(F.lit(z).alias("zoom"), above("x", z).alias("tile_x"), above("y", z).alias("tile_y")) for z in range(deepest + 1))
    )
    return points.select(F.inline(tiles), "points").groupBy("zoom", "tile_x", "tile_y").agg(F.sum("points").alias("points"))
