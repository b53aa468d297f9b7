"""Compare two editions (full snapshots) of the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from fleetlens.functions.labels import concat_matching_names
from fleetlens.functions.rows import row_hash
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.key_sets import KeySet


def drop_unchanged_vehicles(
    old: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop vehicles whose distinct rows are identical in both editions, which is usually most of them.

    Compares one hash per row, so `edition_diff` only has to shuffle per-column hashes for the remaining vehicles.
    """
    versions = _compare_fingerprints(old, new, [row_hash(old.columns).alias("row")])
    changed_ids = KeySet(versions.filter(col("in_old") != col("in_new")), "vehicle_id")
    return changed_ids.members(old), changed_ids.members(new)


def edition_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return vehicles whose distinct rows differ between editions, labeled 'added', 'removed' or 'changed'.

    `changed_columns` lists the columns that differ between old and new rows. Each edition is scanned once, and only
    value hashes are shuffled. Hashes are compared within the same vehicle and column, so a collision hides a change
    with probability 1 in 2**64. Pre-filter large editions with `drop_unchanged_vehicles`.
    """
    value_columns = [name for name in old.columns if name != "vehicle_id"]
    versions = _compare_fingerprints(
        old, new, [row_hash([name]).alias(name) for name in value_columns]
    )
    in_old = bool_or("in_old")
    in_new = bool_or("in_new")
    changed_columns = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in value_columns}
    )
    vehicles = versions.groupBy("vehicle_id").agg(
        bool_or(col("in_old") != col("in_new")).alias("differs"),
        when(~in_old, "added")
        .when(~in_new, "removed")
        .otherwise("changed")
        .alias("change_kind"),
        when(in_old & in_new, changed_columns).alias("changed_columns"),
    )
    return vehicles.filter("differs").drop("differs")


def _compare_fingerprints(
    old: DataFrame, new: DataFrame, fingerprints: list[Column]
) -> DataFrame:
    """Return each vehicle's distinct `fingerprints` with `in_old` and `in_new` presence flags."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    return (
        filter_not_null(combined, "vehicle_id")
        .groupBy("vehicle_id", *fingerprints)
        .agg(bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new"))
    )
