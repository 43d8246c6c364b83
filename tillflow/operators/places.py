"""The nearest other place on the globe, by a grid that is refined where places are near."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import shared_dir

EARTH_RADIUS_M = 6_371_000
# Edges of the grid's cubes, for a globe of radius 1: about 6 km, then 8 times as much
# each; in the last grid all places are neighbours.
CELL_EDGES = (0.001, 0.008, 0.064, 0.512, 4.0)
AXES = ("x", "y", "z")


def nearest_places(places: DataFrame) -> DataFrame:
    """For each place (id, lat, lng in degrees) the nearest other one.

    Distances are great-circle distances in whole metres; of equally distant places the
    smallest id counts. Places are points in a grid of cubes, where poles and the 180th
    meridian need no special case. A place is compared with those of its own and the
    adjoining cubes, and only places that have no sure answer there go on to larger cubes.
    Returns (id, nearest_id, distance_m), NULL for a place that has no other.
    """
    shared_dir(places.sparkSession)
    lat, lng = F.radians(F.col("lat").cast("double")), F.radians(F.col("lng").cast("double"))
    points = places.select(
        "id", (F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z")
    ).checkpoint()
    others = points.select(*(F.col(name).alias(f"other_{name}") for name in points.columns))
    squares = ((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in AXES)
    chord = F.sqrt(reduce(lambda one, two: one + two, squares))
    metres = F.round(2 * EARTH_RADIUS_M * F.asin(F.least(chord / 2, F.lit(1.0)))).cast("bigint")

    open_, answers = points, []
    for edge in CELL_EDGES:
        cell = {axis: F.floor(F.col(axis) / edge) for axis in AXES}
        near = open_.select(*points.columns, *(cell[axis].alias(f"c{axis}") for axis in AXES))
        for axis in AXES:
            steps = F.explode(F.array(*(F.col(f"c{axis}") + step for step in (-1, 0, 1))))
            near = near.withColumn(f"c{axis}", steps)
        kept = others.select("*", *(F.floor(F.col(f"other_{axis}") / edge).alias(f"c{axis}") for axis in AXES))
        pairs = near.join(kept, [f"c{axis}" for axis in AXES]).where("id <> other_id")
        best = pairs.groupBy("id").agg(F.min(F.struct(metres.alias("distance_m"), "other_id")).alias("best"))
        # Places in cubes further away are at least one edge away; a metre allows for rounding.
        sure = F.lit(edge == CELL_EDGES[-1]) | (F.col("best.distance_m") + 1 < edge * EARTH_RADIUS_M)
        answers.append(best.where(sure).select("id", F.col("best.other_id").alias("nearest_id"), "best.distance_m").checkpoint())
        open_ = open_.join(answers[-1].select("id"), "id", "left_anti").checkpoint()
        if open_.isEmpty():
            break
    found = reduce(DataFrame.unionAll, answers)
    return points.select("id").join(found, "id", "left")


def store_positions(coordinates: DataFrame) -> DataFrame:
    """One position for each store id (id, lat, lng): the smallest that lies on the globe."""
    valid = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    positions = coordinates.where(valid & F.col("id").isNotNull()).groupBy("id")
    return positions.agg(F.min(F.struct("lat", "lng")).alias("at")).select("id", "at.lat", "at.lng")
