"""Compute the centroids of taxi zone polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numeric import is_finite
from meterhouse.sources.schemas import ZONE_COORDINATES

# An area this small relative to the magnitude of its summed terms is treated as rounding error.
_AREA_TOLERANCE = 1e-11


def zone_centroids(shapes_df: DataFrame) -> DataFrame:
    """Compute each polygon's planar area centroid in degrees, or null if its area is zero.

    In the shoelace formula each edge forms a signed triangle with the origin, so holes subtract and
    islands add without special cases. The origin is a corner of the polygon's bounding box, which
    avoids losing precision when a zone is small relative to its absolute coordinates.
    """
    rings = F.transform("rings", lambda ring: F.filter(ring, _is_valid_point))
    points = F.flatten(F.array_compact("rings"))
    next_points = F.concat(
        F.slice("ring", 2, F.array_size("ring")), F.slice("ring", 1, 1)
    )
    triangles_df = (
        shapes_df.select(
            "shape_id", F.col("locationid").alias("location_id"), rings.alias("rings")
        )
        .withColumns(
            {"lon0": F.array_min(points["lon"]), "lat0": F.array_min(points["lat"])}
        )
        .withColumn("ring", F.explode_outer("rings"))
        .withColumn(
            "edge", F.explode_outer(F.arrays_zip("ring", next_points.alias("next")))
        )
        .selectExpr(
            "shape_id",
            "location_id",
            "lon0",
            "lat0",
            "edge.ring.lon - lon0 AS x1",
            "edge.ring.lat - lat0 AS y1",
            "edge.next.lon - lon0 AS x2",
            "edge.next.lat - lat0 AS y2",
        )
        .withColumn("area", F.expr("x1 * y2 - x2 * y1"))
    )
    has_area = F.abs(F.sum("area")) > _AREA_TOLERANCE * F.expr(
        "sum(abs(x1 * y2) + abs(x2 * y1))"
    )
    denominator = F.when(has_area, 3 * F.sum("area"))
    return (
        triangles_df.groupBy("shape_id", "location_id", "lon0", "lat0")
        .agg(
            (F.col("lat0") + F.expr("sum(area * (y1 + y2))") / denominator).alias(
                "lat"
            ),
            (F.col("lon0") + F.expr("sum(area * (x1 + x2))") / denominator).alias(
                "lon"
            ),
        )
        .select(*ZONE_COORDINATES)
    )


def _is_valid_point(point: Column) -> Column:
    return is_finite(point["lon"]) & is_finite(point["lat"])
