"""Geographic vehicle aggregations by administrative area, census tract and grid cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    min_by,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetlens.functions.geo import grid_index, has_valid_coordinates, parse_point
from fleetlens.functions.vehicles import is_battery_electric
from fleetlens.operators.aggregates import count_by, rollup_level
from fleetlens.operators.components import edges_by_shared_key, with_component
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.reuse import checkpoint_and_measure, with_columns_once
from fleetlens.schema import COUNTY_KEYS

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

# Exceeds the number of grid rows, so a cell's (x, y) coordinates can be packed into a single ID.
_GRID_STRIDE = 2**16


def geography_rollup(registrations: DataFrame) -> DataFrame:
    """Roll up fleet metrics by city, county, state and overall. `area_level` distinguishes subtotals from null keys."""
    area_cols = (*COUNTY_KEYS, "city")

    # Pre-aggregate by make so the rollup and distinct count don't expand every input row into four grouping sets.
    by_make = registrations.groupBy(*area_cols, "make").agg(
        count("*").alias("vehicles"),
        count_if(is_battery_electric()).alias("battery_vehicles"),
        F.sum("electric_range").alias("range_sum"),
        count("electric_range").alias("range_count"),
    )
    rollup_df = by_make.rollup(*area_cols).agg(
        rollup_level(area_cols).alias("area_level"),
        F.sum("vehicles").alias("vehicles"),
        F.sum("battery_vehicles").alias("battery_vehicles"),
        count_distinct("make").alias("makes"),
        try_divide(F.sum("range_sum"), F.sum("range_count")).alias("mean_range"),
    )
    return rollup_df.select(
        "area_level", *area_cols, "vehicles", "battery_vehicles", "makes", "mean_range"
    )


def approx_distinct_by_area(registrations: DataFrame) -> DataFrame:
    """Estimate distinct counts of vehicle IDs and VIN prefixes per county, per state and overall.

    Raw values are never shuffled: each task emits per-county sketches, which are merged at the higher rollup levels.
    """
    source_col_by_alias = {
        "approx_ids": "vehicle_id",
        "approx_vin_prefixes": "vin_prefix",
    }

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)

    # With this many sketches Spark uses sort-based aggregation, which is fastest with the higher-cardinality key first.
    county_sketches = registrations.groupBy("county", "state").agg(
        count("vehicle_id").alias("id_rows"),
        *(
            build_sketch(column).alias(name)
            for name, column in source_col_by_alias.items()
        ),
    )
    rollup_df = county_sketches.rollup(*COUNTY_KEYS).agg(
        rollup_level(COUNTY_KEYS).alias("area_level"),
        F.sum("id_rows").alias("id_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in source_col_by_alias
        ),
    )
    return rollup_df.select("area_level", *COUNTY_KEYS, "id_rows", *source_col_by_alias)


def tract_adoption_rate(registrations: DataFrame, tracts: DataFrame) -> DataFrame:
    """Compute vehicles per 1,000 households for every census tract and rank the tracts within each county."""
    counts = count_by(
        filter_not_null(registrations, "census_tract"), ["census_tract"], "vehicles"
    )
    vehicles = zeroifnull("vehicles")
    rate = when(col("households") > 0, 1000 * vehicles / col("households"))
    rank = F.rank().over(
        Window.partitionBy(*COUNTY_KEYS).orderBy(desc("per_1000_households"))
    )
    return (
        tracts.join(counts, "census_tract", "left")
        .select(
            "census_tract",
            *COUNTY_KEYS,
            vehicles.alias("vehicles"),
            rate.alias("per_1000_households"),
        )
        .withColumn("county_rank", when(isnotnull("per_1000_households"), rank))
    )


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add `lon` and `lat` from `vehicle_location`; both are null unless it is a valid point."""
    point = col("_point")
    parsed = with_columns_once(df, {"_point": parse_point(col("vehicle_location"))})
    return parsed.withColumns(
        {
            axis: when(has_valid_coordinates(point), point[axis])
            for axis in ("lon", "lat")
        }
    ).drop("_point")


def location_grid_density(registrations: DataFrame) -> DataFrame:
    """Count vehicles per 1/64-degree grid cell. Rows without a valid point are grouped under null coordinates."""
    cell_cols = (
        grid_index(col("lon")).alias("cell_x"),
        grid_index(col("lat")).alias("cell_y"),
    )
    return (
        with_coordinates(registrations)
        .groupBy(*cell_cols)
        .agg(
            count("*").alias("vehicles"),
            count_if(is_battery_electric()).alias("battery_vehicles"),
        )
    )


def vehicle_hotspots(registrations: DataFrame) -> DataFrame:
    """Find connected components of grid cells whose vehicle count is at least the mean over all non-empty cells.

    Each hotspot is identified by its cell with the lowest ID. Cells are adjacent if and only if they share a corner,
    which includes diagonal neighbours.
    """
    non_empty_cells = filter_not_null(
        location_grid_density(registrations), "cell_x"
    ).drop("battery_vehicles")
    cells, metrics = checkpoint_and_measure(non_empty_cells, mean=avg("vehicles"))
    cell_id = col("cell_x").cast("bigint") * _GRID_STRIDE + col("cell_y")
    dense_cells = cells.filter(col("vehicles") >= metrics["mean"]).withColumn(
        "cell", cell_id
    )

    corner_ids = array(
        *(col("cell") + dx * _GRID_STRIDE + dy for dx in (0, 1) for dy in (0, 1))
    )
    return (
        with_component(
            dense_cells, "cell", edges_by_shared_key(dense_cells, "cell", corner_ids)
        )
        .groupBy("component")
        .agg(
            min_by("cell_x", "cell").alias("cell_x"),
            min_by("cell_y", "cell").alias("cell_y"),
            count("*").alias("cells"),
            F.sum("vehicles").alias("vehicles"),
            F.max("vehicles").alias("peak_vehicles"),
        )
        .drop("component")
    )
