"""Update feed queries, each run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import new_scratch_path
from fleetlens.sources import tables
from fleetlens.updates import drift, feed, history
from fleetlens.updates.stored_registry import StoredRegistry
from fleetlens.updates.yearly_figures import YearlyAggregates

BACKLOG_BATCHES = 2


def merge_registry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry, merge the feed into it in order of arrival, and return the stored rows."""
    registry = StoredRegistry(spark, new_scratch_path(spark, "registry"))
    registry.start_from(tables.registrations(spark, data_dir))
    for batch in feed.split_by_arrival(
        tables.registry_updates(spark, data_dir), BACKLOG_BATCHES
    ):
        registry.merge(batch)
    return registry.read()


def refresh_results_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly vehicle counts and mean ranges, then refresh them incrementally for the updated vehicles."""
    aggregates = YearlyAggregates(
        tables.registrations(spark, data_dir), new_scratch_path(spark, "yearly_figures")
    )
    aggregates.start()
    aggregates.revise(tables.registry_updates(spark, data_dir))
    return aggregates.read()


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each vehicle's address and utility."""
    return history.vehicle_history(tables.registry_updates(spark, data_dir))


def county_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles that changed county, by origin and destination."""
    return history.county_moves(
        tables.registrations(spark, data_dir), tables.registry_updates(spark, data_dir)
    )


def month_end_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end vehicle counts per county."""
    updates = tables.registry_updates(spark, data_dir)
    return history.month_end_fleet(tables.registrations(spark, data_dir), updates)


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each month's incoming rows and the registry."""
    updates = tables.registry_updates(spark, data_dir)
    return drift.monthly_value_drift(tables.registrations(spark, data_dir), updates)
