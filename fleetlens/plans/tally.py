"""Additive measures over the registry.

Every standard analysis is a count, a mean or a share, so it can be derived from sums. A tally is a row holding
those sums alongside any grouping columns. Single registrations and their roll-ups have the same measure columns,
so one definition of an analysis can run on raw rows, a small pre-aggregate shared across a job, a stream, or
stored aggregates that are updated incrementally by addition and subtraction.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, try_divide, when

from fleetlens.functions.vehicles import is_eligible, known
from fleetlens.operators.aggregates import sum_by
from fleetlens.operators.filters import filter_groups_by_support
from fleetlens.operators.reuse import checkpoint

# Model years with fewer rows have too small a sample to compare with other years.
MIN_YEAR_ROWS = 500

MEASURE_INPUT_COLUMNS = ("cafv_eligibility", "electric_range", "base_msrp")
MEASURES = (
    "vehicles",
    "eligible",
    "range_count",
    "range_sum",
    "price_count",
    "price_sum",
)


def with_measures(registrations: DataFrame, *, zero_as_null: bool = False) -> DataFrame:
    """Add per-vehicle measure columns. With `zero_as_null`, only ranges and prices above 0 are counted."""
    to_column = known if zero_as_null else col
    electric_range = to_column("electric_range")
    price = to_column("base_msrp")
    one, zero = lit(1), lit(0)
    measures = {
        "vehicles": one,
        "eligible": when(is_eligible(), one).otherwise(zero),
        "range_count": nvl2(electric_range, one, zero),
        "range_sum": electric_range,
        "price_count": nvl2(price, one, zero),
        "price_sum": price,
    }
    return registrations.withColumns(measures)


def negate_measures(tallies: DataFrame) -> DataFrame:
    """Negate every measure, so that adding the result to an aggregate retracts the input rows."""
    return tallies.withColumns({name: -col(name).cast("bigint") for name in MEASURES})


def roll_up(tallies: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by `keys`. Spark prunes unused measure columns all the way down to the scan."""
    return sum_by(tallies, keys, *MEASURES)


def roll_up_grouping_sets(
    tallies: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Eagerly compute one roll-up per named grouping set in a single scan."""
    all_keys = list(dict.fromkeys(key for keys in groupings.values() for key in keys))
    sums = (F.sum(name).alias(name) for name in MEASURES)
    grouped = tallies.groupingSets(
        [list(keys) for keys in groupings.values()], *all_keys
    )
    aggregated = checkpoint(grouped.agg(F.grouping_id().alias("left_out"), *sums))

    def select_grouping_set(keys: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(all_keys)) if key not in keys
        )
        return aggregated.filter(col("left_out") == grouping_id).select(
            *keys, *MEASURES
        )

    return {name: select_grouping_set(keys) for name, keys in groupings.items()}


def roll_up_by_year(
    tallies: DataFrame, *keys: str, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Sum the measures by model year and `keys`, keeping years with at least `min_year_rows` registrations."""
    return filter_groups_by_support(
        roll_up(tallies, "model_year", *keys), "model_year", "vehicles", min_year_rows
    )


def mean_range() -> Column:
    """Return the mean electric range, or null if `range_count` is zero."""
    return try_divide("range_sum", "range_count").alias("mean_range")


def mean_price() -> Column:
    """Return the mean price, or null if `price_count` is zero."""
    return try_divide("price_sum", "price_count").alias("mean_price")


def eligible_share() -> Column:
    """Return the share of vehicles that are eligible, or null if `vehicles` is zero."""
    return try_divide("eligible", "vehicles").alias("eligible_share")
