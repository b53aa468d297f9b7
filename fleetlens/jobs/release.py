"""Release job: aggregate the registry into k-anonymous counts that don't identify a vehicle or its owner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    struct,
    when,
)

from fleetlens.operators.aggregates import count_by
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint
from fleetlens.sources.results import store_all

MIN_VEHICLES = 5
WITHHELD = "withheld"

# Location columns published at each generalisation level, from finest to coarsest.
AREA_LEVELS = {
    "city": ("state", "county", "city"),
    "county": ("state", "county"),
    "state": ("state",),
    "anywhere": (),
}

_VEHICLE_KEYS = ("make", "model", "model_year", "ev_type")
_GROUP_KEYS = (*AREA_LEVELS["city"], *_VEHICLE_KEYS)


def run_release(
    registrations: DataFrame, output_dir: str, min_vehicles: int = MIN_VEHICLES
) -> DataFrame:
    """Overwrite `public` and `withheld` in `output_dir`, and return the public groups plus the withheld total.

    Vehicles with the same attributes are published at the finest of the `AREA_LEVELS` at which their area has at
    least `min_vehicles` distinct ids not yet published. Duplicate rows and null ids count towards `vehicles` but
    not towards that threshold. Registry rows that meet it at no level are suppressed and written to `withheld`.
    """
    keyed_df = registrations.withColumn("group", struct(*_GROUP_KEYS))
    city_counts_df = checkpoint(
        _count_vehicles(keyed_df.withColumn("n_rows", lit(1)), "group")
    )
    meets_threshold = col("distinct_ids") >= min_vehicles

    # Groups below the threshold have few ids, so from here on table sizes are bounded by the number of groups.
    below_threshold_df = Lookup(
        city_counts_df.filter(~meets_threshold).select("group"), ["group"]
    ).join(keyed_df, "left_semi")
    ids_df = checkpoint(
        _assign_area_levels(
            count_by(below_threshold_df, ["group", "vehicle_id"], "n_rows"),
            min_vehicles,
        )
    )
    city_groups_df = city_counts_df.filter(meets_threshold).withColumn(
        "area_level", lit("city")
    )
    groups_df = city_groups_df.unionByName(
        _count_vehicles(
            ids_df.withColumn("group", _generalise_group()), "area_level", "group"
        )
    )
    groups_df = groups_df.select("area_level", "group.*", "vehicles", "distinct_ids")

    is_withheld = col("area_level") == WITHHELD
    withheld_df = Lookup(
        ids_df.filter(is_withheld).select("group").distinct(), ["group"]
    ).join(keyed_df, "left_semi")
    public_df, _ = store_all(
        output_dir,
        public=groups_df.filter(~is_withheld),
        withheld=withheld_df.select(*registrations.columns),
    )
    return public_df.union(groups_df.filter(is_withheld))


def _count_vehicles(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_rows").alias("vehicles"),
        count_distinct("vehicle_id").alias("distinct_ids"),
    )


def _assign_area_levels(ids_df: DataFrame, min_vehicles: int) -> DataFrame:
    """Add the `area_level` at which to publish each id whose group is below the threshold at city level."""
    ids_df = ids_df.withColumn("area_level", lit(WITHHELD))
    is_unassigned = col("area_level") == WITHHELD
    for level, area_columns in list(AREA_LEVELS.items())[1:]:
        window = Window.partitionBy(
            *(f"group.{name}" for name in (*area_columns, *_VEHICLE_KEYS))
        )
        meets_threshold = (
            size(collect_set(when(is_unassigned, col("vehicle_id"))).over(window))
            >= min_vehicles
        )
        ids_df = ids_df.withColumn(
            "area_level",
            when(is_unassigned & meets_threshold, level).otherwise(col("area_level")),
        )
    return ids_df


def _generalise_group() -> Column:
    """Return the `group` struct with nulls in the fields that aren't published at its `area_level`."""

    def mask_field(name: str) -> Column:
        levels = [
            level
            for level, area_columns in AREA_LEVELS.items()
            if name in (*area_columns, *_VEHICLE_KEYS)
        ]
        return when(col("area_level").isin(levels), col("group")[name]).alias(name)

    return struct(*map(mask_field, _GROUP_KEYS))
