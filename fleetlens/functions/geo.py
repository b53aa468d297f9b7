"""Parse WKT `POINT (lon lat)` strings and map coordinates to grid cells."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, struct, substring_index, when

CELLS_PER_DEGREE = 64

_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
_POINT = rf"\APOINT \({_NUMBER} {_NUMBER}\)\z"


def parse_point(wkt: Column) -> Column:
    """Parse a WKT point into a struct of `lon` and `lat`. Return null unless the format matches exactly."""
    coordinates = substring_index(substring_index(wkt, "(", -1), ")", 1)
    lon = substring_index(coordinates, " ", 1).try_cast("double")
    lat = substring_index(coordinates, " ", -1).try_cast("double")
    return when(wkt.rlike(_POINT), struct(lon.alias("lon"), lat.alias("lat")))


def has_valid_coordinates(point: Column) -> Column:
    """Return whether a parsed point's longitude and latitude are within the valid ranges."""
    return point["lon"].between(-180, 180) & point["lat"].between(-90, 90)


def grid_index(degrees: Column) -> Column:
    """Return the grid column or row index of a coordinate."""
    return floor(degrees * CELLS_PER_DEGREE).cast("int")
