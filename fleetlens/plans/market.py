"""Market trends across model years, by make and by county."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from fleetlens.operators.filters import filter_not_null, filter_trailing_periods
from fleetlens.operators.reuse import checkpoint
from fleetlens.plans.analytics import RECENT_YEARS
from fleetlens.plans.tally import MIN_YEAR_ROWS, roll_up_by_year
from fleetlens.schema import COUNTY_KEYS


def make_share_growth(
    measures: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Compute each make's market share and year-over-year volume growth per state and model year.

    A make missing from a year that meets `min_year_rows` counts as 0 vehicles. If the previous year is below that
    threshold, there is no baseline and `previous_vehicles` is null.
    """
    volumes = checkpoint(_yearly_volumes(measures, ("state", "make"), min_year_rows))
    year = col("model_year").cast("bigint")
    market_total = F.sum("vehicles").over(Window.partitionBy("state", "model_year"))
    previous_volume = F.sum("vehicles").over(
        Window.partitionBy("state", "make").orderBy(year).rangeBetween(-1, -1)
    )
    has_previous_year = array_contains(_distinct_years(volumes), year - 1)
    return (
        filter_not_null(volumes, "state", "make")
        .select("state", "model_year", "make", "vehicles")
        .withColumns(
            {
                "share": col("vehicles") / market_total,
                "previous_vehicles": previous_volume,
            }
        )
        .withColumn(
            "previous_vehicles",
            when(has_previous_year, zeroifnull("previous_vehicles")),
        )
        .withColumn(
            "growth",
            try_divide(col("vehicles") - col("previous_vehicles"), "previous_vehicles"),
        )
    )


def county_adoption_curve(
    measures: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Compute zero-filled vehicle counts and running totals per county for every year that meets `min_year_rows`."""
    county_window = Window.partitionBy(*COUNTY_KEYS)
    return (
        _densify_county_years(
            checkpoint(_yearly_volumes(measures, COUNTY_KEYS, min_year_rows))
        )
        .withColumn(
            "cumulative", F.sum("vehicles").over(county_window.orderBy("model_year"))
        )
        .withColumn(
            "cumulative_share",
            col("cumulative") / F.sum("vehicles").over(county_window),
        )
    )


def county_volume_forecast(
    measures: DataFrame,
    min_year_rows: int = MIN_YEAR_ROWS,
    lookback_years: int = RECENT_YEARS,
) -> DataFrame:
    """Fit a least-squares line to each county's recent volumes and forecast the next model year.

    A single year of data gives a slope of 0, and negative forecasts are clamped to 0.
    """
    recent_volumes = filter_trailing_periods(
        _yearly_volumes(measures, COUNTY_KEYS, min_year_rows),
        "model_year",
        lookback_years,
    )
    latest_year = F.max("model_year").over(Window.partitionBy(*COUNTY_KEYS))
    series = _densify_county_years(recent_volumes).withColumn(
        "forecast_year", latest_year + 1
    )

    # Express years as offsets from the forecast year, so the sums are small exact integers and the intercept is the
    # forecast.
    x = col("model_year") - col("forecast_year")
    y = col("vehicles")
    n = count("*")
    scaled_covariance = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    scaled_variance = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    slope = zeroifnull(try_divide(scaled_covariance, scaled_variance))
    forecast = greatest((F.sum(y) - slope * F.sum(x)) / n, lit(0.0))
    return (
        series.groupBy(*COUNTY_KEYS, "forecast_year")
        .agg(slope.alias("slope"), forecast.alias("forecast"))
        .select(*COUNTY_KEYS, "slope", "forecast_year", "forecast")
    )


def _yearly_volumes(
    measures: DataFrame, keys: tuple[str, ...], min_year_rows: int
) -> DataFrame:
    return roll_up_by_year(measures, *keys, min_year_rows=min_year_rows).select(
        "model_year", *keys, "vehicles"
    )


def _distinct_years(volumes: DataFrame) -> Column:
    """Return the distinct model years as an array. `volumes` is checkpointed, so registrations are not rescanned."""
    return volumes.agg(collect_set("model_year")).scalar()


def _densify_county_years(volumes: DataFrame) -> DataFrame:
    """Return a row for every combination of non-null county and year in `volumes`, filling missing counts with 0."""
    vehicles_by_year = map_from_entries(
        collect_list(struct("model_year", "vehicles"))
    ).alias("by_year")
    counties = (
        filter_not_null(volumes, *COUNTY_KEYS)
        .groupBy(*COUNTY_KEYS)
        .agg(vehicles_by_year)
        .withColumn("years", _distinct_years(volumes))
    )
    vehicles = zeroifnull(try_element_at("by_year", col("model_year"))).alias(
        "vehicles"
    )
    return counties.withColumn("model_year", explode("years")).select(
        *COUNTY_KEYS, "model_year", vehicles
    )
