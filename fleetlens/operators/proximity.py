"""Spatial aggregation over all points within a great-circle radius.

Points are indexed as unit vectors in a 3D grid, so the poles and the antimeridian need no special handling. The
cell width equals the radius, so each point is only compared with those in the 27 cells of its neighbourhood.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    cos,
    count,
    explode,
    floor,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    struct,
    xxhash64,
)

from fleetlens.operators.joins import Lookup

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")
GRID_CELL_COLUMNS = ("cube_x", "cube_y", "cube_z")

# Grid cells with more points than this are split across tasks.
POINTS_PER_PARTITION = 2_000


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def with_position(points: DataFrame, radius: float) -> DataFrame:
    """Add the unit vector (`AXES`) of `lon` and `lat`, and its `GRID_CELL_COLUMNS` for the chord length `radius`."""
    lon, lat = radians("lon"), radians("lat")
    vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    cell = (floor(col(axis) / radius) for axis in AXES)
    return points.withColumns(dict(zip(AXES, vector))).withColumns(
        dict(zip(GRID_CELL_COLUMNS, cell))
    )


def is_within(radius: float, other: Sequence[Column | float]) -> Column:
    """Return whether a row's position is within the chord length `radius` of the unit vector `other`."""
    offsets = (col(axis) - coord for axis, coord in zip(AXES, other, strict=True))
    return sum(offset * offset for offset in offsets) <= radius * radius


def sum_weights_within_radius(
    centres: DataFrame,
    points: DataFrame,
    weight_col: str,
    radius: float,
    points_per_part: int = POINTS_PER_PARTITION,
) -> DataFrame:
    """Sum `weight_col` over the points within `radius` of each centre's `lon` and `lat`, omitting centres with none.

    Both inputs must come from `with_position`. Pairs are partially aggregated in the join task and never shuffled.
    """
    salt_counts = Lookup(
        points.groupBy(*GRID_CELL_COLUMNS).agg(
            ceil(count("*") / points_per_part).alias("parts")
        ),
        GRID_CELL_COLUMNS,
    )
    salt = pmod(xxhash64(*AXES), col("parts")).alias("part")
    salted_points = salt_counts.join(points).select(
        *GRID_CELL_COLUMNS, salt, struct(*AXES).alias("point"), weight_col
    )

    offsets = array(
        *(
            lit(list(offset))
            for offset in product((-1, 0, 1), repeat=len(GRID_CELL_COLUMNS))
        )
    )
    exploded = centres.select(
        "lon", "lat", *AXES, *GRID_CELL_COLUMNS, explode(offsets).alias("step")
    )
    neighbours = exploded.withColumns(
        {name: col(name) + col("step")[i] for i, name in enumerate(GRID_CELL_COLUMNS)}
    )
    replicated = salt_counts.join(neighbours).withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return (
        replicated.join(salted_points.hint("merge"), [*GRID_CELL_COLUMNS, "part"])
        .filter(is_within(radius, [col("point")[axis] for axis in AXES]))
        .groupBy("lon", "lat")
        .agg(F.sum(weight_col).alias(weight_col))
    )
