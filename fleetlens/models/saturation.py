"""Estimate each county's saturation level and year by fitting a logistic curve to its cumulative vehicle count.

The curve is ceiling / (1 + exp(-growth_rate * (year - midpoint_year))). For a fixed ceiling it is linear in
log-odds, so it can be fitted with sum aggregates. Each county is fitted over a coarse grid of candidate ceilings
at once, then over a finer grid around the best candidate.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.reuse import checkpoint
from fleetlens.plans.market import county_adoption_curve
from fleetlens.plans.tally import MIN_YEAR_ROWS, with_measures
from fleetlens.schema import COUNTY_KEYS

# Headroom above the current fleet size is searched on a geometric grid, from half a vehicle to household capacity.
N_CEILING_CANDIDATES = 48
VEHICLES_PER_HOUSEHOLD = 2.0
MIN_HEADROOM = 0.5

# A fleet is considered saturated at this fraction of its ceiling.
SATURATION_SHARE = 0.9

# Fitting three parameters requires more than three data points.
MIN_YEARS = 4

_COUNTY_COLUMNS = (
    *COUNTY_KEYS,
    "households",
    "fleet",
    "years",
    "greatest_room",
    "step_ratio",
)
_TRIAL_KEYS = [*COUNTY_KEYS, "step"]


def adoption_saturation_fit(
    registrations: DataFrame, tracts: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Return each county's logistic fit over its supported years, with the saturation year and goodness of fit.

    `fit_status` is 'fitted', or the reason there is no fit: 'no_slowdown_yet' if the data shows no ceiling within
    the county's household capacity, or 'too_little_history' if fewer than four years have vehicles.
    """
    fleets = checkpoint(_observed_fleets(registrations, tracts, min_year_rows))
    coarse_fits = _grid_search_curves(fleets, lit(MIN_HEADROOM), col("greatest_room"))
    bounds = coarse_fits.select(
        *COUNTY_KEYS,
        (col("fit.room") / col("step_ratio")).alias("low"),
        least(col("fit.room") * col("step_ratio"), col("greatest_room")).alias("high"),
    )
    best_fits = _grid_search_curves(
        checkpoint(fleets.join(bounds, list(COUNTY_KEYS))), col("low"), col("high")
    )

    fit = col("fit")
    status = (
        when(col("years") < MIN_YEARS, "too_little_history")
        .when(
            fit["room"] * sqrt("step_ratio") > col("greatest_room"), "no_slowdown_yet"
        )
        .otherwise("fitted")
    )
    fits_with_status = best_fits.withColumns(
        {"fit_status": status, "fit": when(status == "fitted", fit)}
    )
    saturation_log_odds = lit(math.log(SATURATION_SHARE / (1 - SATURATION_SHARE)))
    return fits_with_status.select(
        *COUNTY_KEYS,
        col("fleet").alias("vehicles"),
        "households",
        "fit_status",
        "fit.ceiling",
        (1000 * fit["ceiling"] / col("households")).alias(
            "ceiling_per_1000_households"
        ),
        "fit.growth_rate",
        "fit.midpoint_year",
        (
            fit["midpoint_year"] + try_divide(saturation_log_odds, fit["growth_rate"])
        ).alias("level_off_year"),
        "fit.r_squared",
    )


def _observed_fleets(
    registrations: DataFrame, tracts: DataFrame, min_year_rows: int
) -> DataFrame:
    """Return `cumulative` vehicles per county and year, with `households`, final `fleet` size and `years` of growth.

    If the household count is unknown or household capacity is already reached, the search is bounded by the fleet
    size squared. A curve with a higher ceiling differs from exponential growth by less than one vehicle.
    """
    households = sum_by(tracts.filter(col("households") > 0), COUNTY_KEYS, "households")
    county_window = Window.partitionBy(*COUNTY_KEYS)
    headroom = VEHICLES_PER_HOUSEHOLD * col("households") - col("fleet")
    return (
        county_adoption_curve(with_measures(registrations), min_year_rows)
        .filter(col("cumulative") > 0)
        .join(households, list(COUNTY_KEYS), "left")
        .withColumn("fleet", F.max("cumulative").over(county_window))
        .withColumn("years", count_if(col("vehicles") > 0).over(county_window))
        .withColumn(
            "latest_year", F.max("model_year").over(county_window).cast("double")
        )
        .withColumn(
            "greatest_room",
            when(headroom > MIN_HEADROOM, headroom).otherwise(F.pow("fleet", 2)),
        )
    )


def _grid_search_curves(
    fleets: DataFrame, min_headroom: Column, max_headroom: Column
) -> DataFrame:
    """Return each county's best `fit` over a grid of ceilings whose headroom grows by a factor of `step_ratio`."""
    trials = (
        fleets.withColumn(
            "step_ratio",
            F.pow(max_headroom / min_headroom, 1 / (N_CEILING_CANDIDATES - 1)),
        )
        .withColumn("step", explode(sequence(lit(0), lit(N_CEILING_CANDIDATES - 1))))
        .withColumn("room", min_headroom * F.pow("step_ratio", "step"))
        .withColumn("ceiling", col("fleet") + col("room"))
    )
    best_fit = F.min(
        struct(
            "squared_error",
            "room",
            "ceiling",
            "growth_rate",
            "midpoint_year",
            "r_squared",
        )
    )
    return (
        _with_fit_metrics(_fit_curves(trials), trials)
        .groupBy(*_COUNTY_COLUMNS)
        .agg(best_fit.alias("fit"))
    )


def _fit_curves(trials: DataFrame) -> DataFrame:
    """Estimate `growth_rate` and `midpoint_year` per county and step by weighted least squares on the log-odds."""
    ceiling = col("ceiling")
    observed = col("cumulative")
    # Offset years from the latest one to avoid losing precision when subtracting their squares.
    year = col("model_year") - col("latest_year")
    log_odds = log(observed / (ceiling - observed))
    # These weights scale each log-odds residual to approximate the corresponding error in vehicle count.
    weight = (observed * (1 - observed / ceiling)) ** 2

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    rate = try_divide(
        mean(year * log_odds) - mean(year) * mean(log_odds),
        mean(year * year) - mean(year) ** 2,
    )
    midpoint = F.max("latest_year") + mean(year) - try_divide(mean(log_odds), rate)
    return trials.groupBy(*_TRIAL_KEYS).agg(
        rate.alias("growth_rate"), midpoint.alias("midpoint_year")
    )


def _with_fit_metrics(curves: DataFrame, trials: DataFrame) -> DataFrame:
    """Return each curve with its county columns, mean `squared_error` of the vehicle count, and `r_squared`."""
    years_past_midpoint = col("model_year") - col("midpoint_year")
    predicted = col("ceiling") / (1 + exp(-col("growth_rate") * years_past_midpoint))
    squared_error = avg((col("cumulative") - predicted) ** 2)
    r_squared = 1 - try_divide(squared_error, var_pop("cumulative"))
    return (
        trials.join(curves, _TRIAL_KEYS)
        .groupBy(*_COUNTY_COLUMNS, "room", "ceiling", "growth_rate", "midpoint_year")
        .agg(squared_error.alias("squared_error"), r_squared.alias("r_squared"))
    )
