"""Chart datasets. Each is derived from a single `analytics` result, never directly from the registrations table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    desc_nulls_last,
)

from fleetlens.functions.labels import (
    parse_label_number,
    label_or_default,
    truncate_text,
)
from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.filters import exclude, filter_not_null
from fleetlens.operators.ranking import (
    restrict_to_top,
    top_k,
    top_k_per_group,
    with_global_row_number,
)
from fleetlens.plans.analytics import TOP_STATES
from fleetlens.plans.tally import MIN_YEAR_ROWS

# District label for vehicles registered outside the home state.
NO_DISTRICT = "Not Washington"

# Makes and model years whose recorded prices are known to be far too high.
PRICE_OUTLIER_MAKE_YEARS = (("FISKER", 2012), ("QUORVANE", 2012))

# First and last model year on the eligible-share chart.
CHARTED_YEARS = (2011, 2023)


def state_map_totals(make_volumes: DataFrame) -> DataFrame:
    """Sum vehicles per non-null state from `make_volume_by_state_year`."""
    return sum_by(filter_not_null(make_volumes, "state"), ["state"], "vehicles")


def top_makes_by_state_year(
    make_volumes: DataFrame, states: int = TOP_STATES, makes: int = 5
) -> DataFrame:
    """Return each year's top makes in the states with the most vehicles. Uses dense rank, so ties add rows."""
    top_state_volumes = restrict_to_top(
        filter_not_null(make_volumes, "state"), "state", F.sum("vehicles"), states
    )
    keys = ["state", "model_year"]
    order = [desc("vehicles")]
    return top_k_per_group(
        top_state_volumes, keys, order, makes, dense=True, out="make_rank"
    )


def top_counties(county_volumes: DataFrame, counties: int = 20) -> DataFrame:
    """Return the top counties by vehicle count from `volume_by_county`."""
    return top_k(county_volumes, [desc("vehicles"), "county"], counties)


def priciest_makes_series(
    yearly_prices: DataFrame,
    excluded: Sequence[tuple[str, int]] = PRICE_OUTLIER_MAKE_YEARS,
    makes: int = 10,
) -> DataFrame:
    """Return yearly mean prices for the most expensive makes, omitting the `excluded` (make, year) pairs.

    Makes are ranked by the unweighted mean of their yearly means, so every year counts equally regardless of volume.
    """
    series = filter_not_null(yearly_prices, "make")
    for make, year in excluded:
        series = exclude(series, (col("make") == make) & (col("model_year") == year))
    # Decimal sums are order-independent, so makes with equal prices tie regardless of partitioning.
    make_mean = avg(col("mean_price").cast("decimal(38, 18)")).cast("double")
    make_means = series.groupBy("make").agg(make_mean.alias("make_mean"))
    top_makes = top_k(make_means, [desc("make_mean"), "make"], makes)
    return series.join(broadcast(top_makes), "make")


def top_models_in_top_utilities(
    model_volumes: DataFrame, utilities: int = 5, models: int = 5, label_width: int = 40
) -> DataFrame:
    """Return the most common models in the largest utility areas from `volume_by_model_utility_type`."""
    utility_col = "electric_utility"
    top_utility_volumes = restrict_to_top(
        filter_not_null(model_volumes, utility_col),
        utility_col,
        F.sum("vehicles"),
        utilities,
    )
    ranked = top_k_per_group(
        top_utility_volumes,
        [utility_col],
        [desc("vehicles"), "make", "model", "ev_type"],
        models,
    )
    short_name = truncate_text(col(utility_col), label_width).alias("utility_short")
    return ranked.select(
        utility_col, "place", short_name, "make", "model", "ev_type", "vehicles"
    )


def top_models_by_type(model_volumes: DataFrame, models: int = 10) -> DataFrame:
    """Return the most common model names per EV type from `volume_by_model_utility_type`."""
    totals = sum_by(
        filter_not_null(model_volumes, "ev_type", "model"),
        ["ev_type", "model"],
        "vehicles",
    )
    return top_k_per_group(totals, ["ev_type"], [desc("vehicles"), "model"], models)


def district_chart_labels(district_volumes: DataFrame) -> DataFrame:
    """Return district counts with a label and sort position: numeric labels by value, then non-numeric labels.

    The district column may be an integer or a string. Equivalent numeric values, such as '07' and '7.0', are merged.
    """
    district = col("legislative_district")
    is_string = dict(district_volumes.dtypes)["legislative_district"] == "string"
    number = parse_label_number(district) if is_string else district
    label = coalesce(number.cast("string"), label_or_default(district, NO_DISTRICT))
    labelled = sum_by(
        district_volumes,
        [label.alias("district_label"), number.alias("number")],
        "vehicles",
    )
    return with_global_row_number(
        labelled, [asc_nulls_last("number"), "district_label"]
    ).drop("number")


def top_recent_range_makes(recent_ranges: DataFrame, makes: int = 10) -> DataFrame:
    """Return the top makes by recent mean range from `recent_mean_range_by_make`."""
    return top_k(recent_ranges, [desc_nulls_last("mean_range"), "make"], makes)


def eligible_share_series(
    yearly_shares: DataFrame,
    years: tuple[int, int] = CHARTED_YEARS,
    min_year_rows: int = MIN_YEAR_ROWS,
) -> DataFrame:
    """Filter `eligible_share_by_year` to model years within `years` whose total is at least `min_year_rows`."""
    return yearly_shares.filter(
        col("model_year").between(*years) & (col("total") >= min_year_rows)
    )
