"""Standard analyses: vehicle counts, mean ranges and prices, and incentive eligibility share.

Analyses by model year use only supported years, meaning those with at least `min_year_rows` rows. The others use
every row. The input is not cleaned: duplicates are counted, strings are compared as stored, zeros are included in
means unless the tallies were built with `zero_as_null`, and null keys form their own group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when, zeroifnull

from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.filters import filter_min_support, filter_trailing_periods
from fleetlens.operators.ranking import restrict_to_top, top_k
from fleetlens.plans.tally import (
    MIN_YEAR_ROWS,
    eligible_share,
    mean_price,
    mean_range,
    roll_up,
    roll_up_by_year,
)
from fleetlens.schema import PROJECTED_COLUMNS, SHORT_NAMES

TOP_STATES = 3
RECENT_YEARS = 5


def select_analysis_columns(registrations: DataFrame) -> DataFrame:
    """Select the twelve analysis columns, renaming any CSV headers to short names. Values are unchanged."""
    return registrations.withColumnsRenamed(SHORT_NAMES).select(*PROJECTED_COLUMNS)


def supported_year_rows(
    registrations: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Select the analysis columns and keep only rows from supported years."""
    return filter_min_support(
        select_analysis_columns(registrations), "model_year", min_year_rows
    )


def rows_per_year(tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS) -> DataFrame:
    """Count rows per model year and flag the years with enough rows for the yearly analyses."""
    is_supported = col("model_year").isNotNull() & (col("vehicles") >= min_year_rows)
    return (
        roll_up(tallies, "model_year")
        .select(
            "model_year",
            col("vehicles").alias("n_rows"),
            is_supported.alias("supported"),
        )
        .orderBy("model_year")
    )


def year_filter_summary(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Return a single-row summary of the year filter: row counts before and after, and the years retained."""
    supported_year = when(col("supported"), col("model_year"))
    return rows_per_year(tallies, min_year_rows).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        zeroifnull(F.sum(when(col("supported"), col("n_rows")))).alias(
            "supported_rows"
        ),
        count(supported_year).alias("supported_years"),
        F.min(supported_year).alias("first_year"),
        F.max(supported_year).alias("latest_year"),
    )


def make_volume_by_state_year(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Count vehicles per state, model year and make, with makes in descending order of volume."""
    return (
        roll_up_by_year(tallies, "state", "make", min_year_rows=min_year_rows)
        .select("state", "model_year", "make", "vehicles")
        .orderBy("state", "model_year", desc("vehicles"), "make")
    )


def top_states(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS, states: int = TOP_STATES
) -> DataFrame:
    """Return the states with the most vehicles in the supported years."""
    totals = roll_up(
        roll_up_by_year(tallies, "state", min_year_rows=min_year_rows), "state"
    )
    state_totals = totals.select("state", col("vehicles").alias("state_vehicles"))
    return top_k(state_totals, [desc("state_vehicles"), "state"], states)


def leading_makes_in_top_states(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS, states: int = TOP_STATES
) -> DataFrame:
    """Count vehicles per make across all supported years, for each of the top states by volume."""
    totals = roll_up(
        roll_up_by_year(tallies, "state", "make", min_year_rows=min_year_rows),
        "state",
        "make",
    )
    return (
        restrict_to_top(totals, "state", F.sum("vehicles"), states)
        .select("state", "make", col("vehicles").alias("make_vehicles"))
        .orderBy("state", desc("make_vehicles"), "make")
    )


def volume_by_year_type(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Count vehicles per model year and EV type."""
    return (
        roll_up_by_year(tallies, "ev_type", min_year_rows=min_year_rows)
        .select("model_year", "ev_type", "vehicles")
        .orderBy("model_year", "ev_type")
    )


def mean_range_by_year_type(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Return the mean range per model year and EV type. Groups without range data are kept with a null mean."""
    return (
        roll_up_by_year(tallies, "ev_type", min_year_rows=min_year_rows)
        .select("model_year", "ev_type", mean_range())
        .orderBy("model_year", "ev_type")
    )


def volume_by_county(tallies: DataFrame) -> DataFrame:
    """Count vehicles per county name, regardless of state, in descending order of volume."""
    return (
        roll_up(tallies, "county")
        .select("county", "vehicles")
        .orderBy(desc("vehicles"), "county")
    )


def mean_price_by_year_make(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Return the mean list price per model year and make. Groups without price data are omitted."""
    return (
        roll_up_by_year(tallies, "make", min_year_rows=min_year_rows)
        .filter(col("price_count") > 0)
        .select("model_year", "make", mean_price())
        .orderBy("model_year", "make")
    )


def mean_range_by_eligibility(tallies: DataFrame) -> DataFrame:
    """Return the mean range per incentive eligibility category. Categories without range data are omitted."""
    return (
        roll_up(tallies, "cafv_eligibility")
        .filter(col("range_count") > 0)
        .select("cafv_eligibility", mean_range())
        .orderBy("cafv_eligibility")
    )


def volume_by_model_utility_type(tallies: DataFrame) -> DataFrame:
    """Count vehicles per make, model, utility list and EV type, in descending order of volume."""
    keys = ("make", "model", "electric_utility", "ev_type")
    return (
        roll_up(tallies, *keys)
        .select(*keys, "vehicles")
        .orderBy(desc("vehicles"), *keys)
    )


def volume_by_district(tallies: DataFrame) -> DataFrame:
    """Count vehicles per legislative district. Out-of-state vehicles have a null district, which sorts first."""
    key = "legislative_district"
    return roll_up(tallies, key).select(key, "vehicles").orderBy(key)


def recent_mean_range_by_make(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS, years: int = RECENT_YEARS
) -> DataFrame:
    """Return the mean range per make over the last `years` model years, ending at the latest supported year."""
    by_year = roll_up_by_year(tallies, "make", min_year_rows=min_year_rows)
    recent = filter_trailing_periods(
        by_year.select("model_year", "make", "range_sum", "range_count"),
        "model_year",
        years,
    )
    by_make = sum_by(recent, ["make"], "range_sum", "range_count")
    return by_make.select("make", mean_range()).orderBy(desc("mean_range"), "make")


def eligible_share_by_year(
    tallies: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Return the share of each model year's vehicles that qualify for the clean-fuel incentive."""
    return (
        roll_up(tallies, "model_year")
        .filter(col("model_year").isNotNull() & (col("vehicles") >= min_year_rows))
        .select(
            "model_year", col("vehicles").alias("total"), "eligible", eligible_share()
        )
        .orderBy("model_year")
    )
