"""Merge semantics for the update feed.

An update is either a full-row upsert or a removal. For each vehicle, the update with the greatest `effective_at`
takes precedence, with ties broken by `update_id`. Results are therefore unaffected by arrival order or redelivery.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.key_sets import KeySet
from fleetlens.operators.timeline import latest_per_key
from fleetlens.schema import REGISTRY_COLUMNS, UPDATES

PRECEDENCE_COLUMNS = ("effective_at", "update_id")

# Columns needed to identify a vehicle's latest update and whether it is a removal.
UPDATE_METADATA_COLUMNS = ("vehicle_id", "update_kind", *PRECEDENCE_COLUMNS)


def is_removal() -> Column:
    """Return a predicate that is true for removals and never null."""
    return col("update_kind").eqNullSafe("remove")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per vehicle, including removals. Updates with a null vehicle id are dropped."""
    return latest_per_key(
        filter_not_null(updates, "vehicle_id"), ["vehicle_id"], PRECEDENCE_COLUMNS
    )


def as_baseline_updates(registrations: DataFrame) -> DataFrame:
    """Convert registry rows to the update schema with null metadata, so any real update takes precedence."""
    null_metadata = {
        f.name: lit(None).cast(f.dataType)
        for f in UPDATES
        if f.name not in REGISTRY_COLUMNS
    }
    return registrations.withColumns(null_metadata)


def updated_vehicle_ids(updates: DataFrame) -> KeySet:
    """Return the set of vehicle ids in `updates`."""
    return KeySet(updates, "vehicle_id")


def apply_updates(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all registry rows of each updated vehicle with its latest update, or drop them if that is a removal."""
    upserts = (
        latest_updates(updates).filter(~is_removal()).select(*registrations.columns)
    )
    return upserts.unionByName(updated_vehicle_ids(updates).others(registrations))


def split_by_arrival(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of updates into `n_batches` batches of similar size, ordered by `received_at`."""
    if n_batches < 2:
        return [updates]
    # Collect the boundaries as strings to avoid time zone conversion.
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        updates.agg(
            percentile_approx("received_at", quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    boundary_filters = (
        col("received_at") >= lit(boundary).cast("timestamp_ntz")
        for boundary in boundaries
    )
    return [
        updates.filter(start & ~end)
        for start, end in pairwise([lit(True), *boundary_filters, lit(False)])
    ]
