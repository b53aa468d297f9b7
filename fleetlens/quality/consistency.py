"""Cross-row consistency checks and referential integrity checks against the census tract table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    lower,
    overlay,
    sequence,
    sha2,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
)

from fleetlens.functions.rows import conflicting_columns
from fleetlens.operators.aggregates import count_by, sum_by
from fleetlens.operators.components import edges_by_shared_key, with_component
from fleetlens.operators.filters import filter_not_null, filter_min_support
from fleetlens.operators.reuse import checkpoint
from fleetlens.schema import COUNTY_KEYS


def repeated_vehicle_ids(registrations: DataFrame) -> DataFrame:
    """Return duplicate vehicle ids with their row count, distinct row count and conflicting columns.

    Ids are counted first, so only rows with a duplicate id are compared across all columns.
    """
    non_key_columns = [name for name in registrations.columns if name != "vehicle_id"]
    versions = count_by(
        filter_min_support(registrations, "vehicle_id", 2),
        registrations.columns,
        "copies",
    )
    return versions.groupBy("vehicle_id").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("distinct_rows"),
        conflicting_columns(non_key_columns).alias("differing_columns"),
    )


def vin_prefix_conflicts(registrations: DataFrame) -> DataFrame:
    """Return VIN prefixes with more than one make, model or year, along with their most frequent combination."""
    attributes = ("make", "model", "model_year")
    counts = count_by(
        filter_not_null(registrations, "vin_prefix", *attributes),
        ["vin_prefix", *attributes],
        "n_rows",
    )
    return (
        counts.groupBy("vin_prefix")
        .agg(
            count("*").alias("descriptions"),
            F.sum("n_rows").alias("n_rows"),
            F.min(struct(-col("n_rows"), *attributes)).alias("prevailing"),
            (F.sum("n_rows") - F.max("n_rows")).alias("conflicting_rows"),
        )
        .filter(col("descriptions") > 1)
        .select(
            "vin_prefix",
            "descriptions",
            "n_rows",
            *(f"prevailing.{name}" for name in attributes),
            "conflicting_rows",
        )
    )


def check_tract_references(registrations: DataFrame, tracts: DataFrame) -> DataFrame:
    """Count rows by state, county and `verdict`: whether their census tract exists and matches that location."""
    tract_counts = count_by(registrations, ["census_tract", *COUNTY_KEYS], "n_rows")
    lookup = tracts.select("census_tract", struct(*COUNTY_KEYS).alias("listed"))
    status = (
        when(isnull("census_tract"), "no_tract")
        .when(isnull("listed"), "unknown_tract")
        .when(~col("state").eqNullSafe(col("listed.state")), "other_state")
        .when(~col("county").eqNullSafe(col("listed.county")), "other_county")
        .otherwise("ok")
    )
    return sum_by(
        tract_counts.join(lookup, "census_tract", "left"),
        [*COUNTY_KEYS, status.alias("verdict")],
        "n_rows",
    )


def city_spelling_groups(registrations: DataFrame) -> DataFrame:
    """Cluster city spellings and label each with its group's most frequent spelling, `main_city`.

    Within a county, spellings are linked if their edit distance is at most one, ignoring case and surrounding
    spaces. Each group is a connected component of the resulting graph.
    """
    city_keys = [*COUNTY_KEYS, "city"]
    spellings = checkpoint(
        count_by(filter_not_null(registrations, *city_keys), city_keys, "n_rows")
        .withColumns(
            {"area": to_json(array(*COUNTY_KEYS)), "folded": lower(trim("city"))}
        )
        .withColumn("spelling", _hash_parts(col("area"), col("folded")))
    )
    edges = edges_by_shared_key(
        spellings, "spelling", _one_edit_keys(col("area"), col("folded"))
    )
    members = with_component(
        spellings.select(*city_keys, "n_rows", "spelling"), "spelling", edges
    )
    groups = members.groupBy("component").agg(
        F.min(struct(-col("n_rows"), "city"))["city"].alias("main_city"),
        F.sum("n_rows").alias("group_rows"),
    )
    return members.join(groups, "component").select(
        *city_keys, "n_rows", "main_city", "group_rows"
    )


def _one_edit_keys(scope: Column, text: Column) -> Column:
    """Build join keys such that two strings in a scope share a key if and only if they are at most one edit apart.

    Each key represents the string with a wildcard that either replaces a character or is inserted before it.
    This avoids pairwise comparisons, and each key is shared by at most one string per possible character.
    """
    positions = sequence(lit(1), length(text) + 1)
    substitution_keys = transform(
        positions, lambda pos: _hash_parts(scope, pos, overlay(text, lit(""), pos, 1))
    )
    insertion_keys = transform(positions, lambda pos: _hash_parts(scope, pos, text))
    return concat(substitution_keys, insertion_keys)


def _hash_parts(*parts: Column) -> Column:
    """Hash the parts to a fixed-width key, so that a long string isn't shuffled once per position."""
    return unhex(sha2(concat_ws(":", *parts), 256))
