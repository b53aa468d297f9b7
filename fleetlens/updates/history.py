"""Reconstruct registry history from the update feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from fleetlens.functions.dates import month_start
from fleetlens.operators.aggregates import count_by, sum_by
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.joins import Lookup
from fleetlens.operators.reuse import checkpoint
from fleetlens.operators.timeline import latest_per_key, build_validity_periods
from fleetlens.schema import COUNTY_KEYS
from fleetlens.updates.feed import (
    PRECEDENCE_COLUMNS,
    UPDATE_METADATA_COLUMNS,
    is_removal,
    latest_updates,
)


def vehicle_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each vehicle's address and utility; `valid_to` is exclusive, null if current.

    Updates with the same effective time are deduplicated to the highest `update_id`. An update that changes none
    of the four tracked attributes does not start a new period.
    """
    attributes = when(~is_removal(), struct(*COUNTY_KEYS, "city", "electric_utility"))
    events = filter_not_null(updates, "vehicle_id").select(
        "vehicle_id", *PRECEDENCE_COLUMNS, attributes.alias("whereabouts")
    )
    deduplicated = latest_per_key(events, ["vehicle_id", "effective_at"], ["update_id"])
    periods = build_validity_periods(
        deduplicated, "vehicle_id", "effective_at", "whereabouts"
    )
    return filter_not_null(periods, "whereabouts").select(
        "vehicle_id", "valid_from", "valid_to", "whereabouts.*"
    )


def county_moves(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    """Count vehicles that changed county, by origin (from the registry) and destination (from the latest update).

    Removed vehicles are excluded. A vehicle registered in two counties is counted once per origin.
    """
    latest = latest_updates(
        updates.select(*UPDATE_METADATA_COLUMNS, *COUNTY_KEYS)
    ).filter(~is_removal())
    origins = filter_not_null(registrations, *COUNTY_KEYS).select(
        "vehicle_id", struct(*COUNTY_KEYS).alias("origin")
    )
    destinations = filter_not_null(latest, *COUNTY_KEYS).select(
        "vehicle_id", struct(*COUNTY_KEYS).alias("destination")
    )
    moves = (
        Lookup(destinations, ["vehicle_id"])
        .join(origins)
        .filter(col("origin") != col("destination"))
    )
    return (
        count_by(moves.distinct(), ["origin", "destination"], "vehicles")
        .select("origin.*", "destination.*", "vehicles")
        .toDF("from_state", "from_county", "to_state", "to_county", "vehicles")
    )


def month_end_fleet(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    """Count vehicles per county at the end of every month in which an update takes effect.

    To avoid rebuilding the registry for each month, every interval a vehicle spends in a county contributes +1 in
    its start month and -1 in its end month. A running sum per county then gives the counts.
    """
    monthly_updates = checkpoint(_latest_updates_per_month(updates))
    months = monthly_updates.agg(collect_set("since")).scalar()
    has_started = isnull("since") | (col("month_start") >= col("since"))
    has_not_ended = isnull("until") | (col("month_start") < col("until"))
    return (
        _fleet_size_intervals(_count_county_intervals(registrations, monthly_updates))
        .filter(col("vehicles") > 0)
        .withColumn("months", months)
        .withColumn("month_start", explode("months"))
        .filter(has_started & has_not_ended)
        .select("month_start", *COUNTY_KEYS, "vehicles")
    )


def _latest_updates_per_month(updates: DataFrame) -> DataFrame:
    """Return the latest update per vehicle and month, valid from that month (`since`) to the next update's (`until`)."""
    effective_month = month_start("effective_at").alias("since")
    events = filter_not_null(updates, "vehicle_id").select(
        *UPDATE_METADATA_COLUMNS, *COUNTY_KEYS, effective_month
    )
    window = Window.partitionBy("vehicle_id").orderBy("since")
    return (
        latest_per_key(events, ["vehicle_id", "since"], PRECEDENCE_COLUMNS)
        .drop(*PRECEDENCE_COLUMNS)
        .withColumns(
            {
                "until": lead("since").over(window),
                "is_first": lag("since").over(window).isNull(),
            }
        )
    )


def _count_county_intervals(
    registrations: DataFrame, monthly_updates: DataFrame
) -> DataFrame:
    """Count vehicles per county and month interval. Baseline rows have a null start and end at their first update."""
    first_updates = monthly_updates.filter("is_first").select(
        "vehicle_id", col("since").alias("until")
    )
    baseline = Lookup(first_updates, ["vehicle_id"]).join(
        registrations.select("vehicle_id", *COUNTY_KEYS), "left"
    )
    intervals = monthly_updates.filter(~is_removal()).unionByName(
        baseline, allowMissingColumns=True
    )
    return count_by(intervals, [*COUNTY_KEYS, "since", "until"], "vehicles")


def _fleet_size_intervals(interval_counts: DataFrame) -> DataFrame:
    """Compute each county's vehicle count per [`since`, `until`) interval between changes; null bounds are open."""
    start_delta = struct("since", col("vehicles").alias("change"))
    end_delta = struct(col("until").alias("since"), (-col("vehicles")).alias("change"))
    deltas = when(isnull("until"), array(start_delta)).otherwise(
        array(start_delta, end_delta)
    )
    net_deltas = sum_by(
        interval_counts.select(*COUNTY_KEYS, inline(deltas)),
        [*COUNTY_KEYS, "since"],
        "change",
    )

    window = Window.partitionBy(*COUNTY_KEYS).orderBy(asc_nulls_first("since"))
    return net_deltas.withColumns(
        {"vehicles": F.sum("change").over(window), "until": lead("since").over(window)}
    )
