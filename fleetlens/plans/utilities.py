"""Analyses of the utility companies listed in the delimited `electric_utility` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, explode, size, when

from fleetlens.functions.vehicles import parse_utility_companies
from fleetlens.operators.aggregates import count_by
from fleetlens.operators.components import with_component
from fleetlens.operators.filters import filter_not_null
from fleetlens.operators.reuse import checkpoint
from fleetlens.operators.sketches import frequent_combinations


def utility_company_volume(registrations: DataFrame) -> DataFrame:
    """Count vehicles per company: all that list it, those that list only it, and its evenly apportioned share."""
    return (
        _explode_utility_companies(registrations)
        .groupBy("company")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.sum(when(col("listed") == 1, col("vehicles")).otherwise(0)).alias(
                "sole_vehicles"
            ),
            F.sum(col("vehicles") / col("listed")).alias("apportioned"),
        )
    )


def utility_groups(registrations: DataFrame) -> DataFrame:
    """Find connected components of companies that share customers, each named after the company that sorts first.

    All companies in a list belong to the same component, so attributing the list to its first company counts
    each vehicle once per group.
    """
    exploded = checkpoint(_explode_utility_companies(registrations))
    attributed_vehicles = F.sum(
        when(col("company") == col("first_company"), col("vehicles"))
    )
    members = with_component(
        exploded.groupBy("company").agg(attributed_vehicles.alias("vehicles")),
        "company",
        exploded.select("company", "first_company"),
    ).withColumnRenamed("component", "group_name")
    groups = members.groupBy("group_name").agg(
        count("*").alias("group_companies"), F.sum("vehicles").alias("group_vehicles")
    )
    return members.join(groups, "group_name").select("company", *groups.columns)


def frequent_model_utility_pairs(
    registrations: DataFrame, share: float = 0.002
) -> DataFrame:
    """Find (make, model, utility list) combinations covering at least `share` of the rows that have all three."""
    keys = ("make", "model", "electric_utility")
    return frequent_combinations(
        filter_not_null(registrations, *keys), keys, share, "approx_vehicles"
    )


def _explode_utility_companies(registrations: DataFrame) -> DataFrame:
    """Return one row per distinct utility list and company, aggregating first so each list is parsed only once."""
    list_counts = count_by(
        filter_not_null(registrations, "electric_utility"),
        ["electric_utility"],
        "vehicles",
    )
    return (
        list_counts.select(
            "vehicles", parse_utility_companies(col("electric_utility")).alias("names")
        )
        .withColumns({"listed": size("names"), "first_company": array_min("names")})
        .select(
            explode("names").alias("company"), "first_company", "listed", "vehicles"
        )
    )
