"""Range and price statistics: completeness, distributions, outlier detection and imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    last,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from fleetlens.functions.vehicles import known
from fleetlens.operators.aggregates import count_by
from fleetlens.operators.filters import filter_not_null, filter_groups_by_support
from fleetlens.operators.joins import Lookup
from fleetlens.operators.quantiles import exact_quantiles
from fleetlens.operators.reuse import checkpoint
from fleetlens.plans.tally import (
    MIN_YEAR_ROWS,
    mean_price,
    mean_range,
    roll_up,
    roll_up_by_year,
    with_measures,
)

PERCENTILES = (5, 25, 50, 75, 95)

# At this accuracy, the percentile sketch has a rank error of at most 0.1 percentage points.
SKETCH_ACCURACY = 1000

_MODEL_KEYS = ("make", "model", "ev_type")


def known_range_and_price_means(
    registrations: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Compute the mean and count of positive ranges and prices per make, for each year that meets `min_year_rows`."""
    measures = with_measures(registrations, zero_as_null=True)
    return roll_up_by_year(measures, "make", min_year_rows=min_year_rows).select(
        "model_year",
        "make",
        "vehicles",
        col("range_count").alias("known_ranges"),
        mean_range().alias("mean_known_range"),
        col("price_count").alias("known_prices"),
        mean_price().alias("mean_known_price"),
    )


def range_box_by_eligibility(
    registrations: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics of range per CAFV eligibility status: exact quartiles, whiskers and outlier count."""
    group_col = "cafv_eligibility"
    range_col = "electric_range"
    counts = checkpoint(
        count_by(
            filter_not_null(registrations, range_col),
            [group_col, range_col],
            "n_values",
        )
    )
    quartiles = exact_quantiles(
        counts,
        [group_col],
        range_col,
        "n_values",
        {"q1": 0.25, "median_range": 0.5, "q3": 0.75},
    )

    scaled_iqr = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = col(range_col).between(col("q1") - scaled_iqr, col("q3") + scaled_iqr)
    return (
        counts.join(
            quartiles.withColumnRenamed(group_col, "box"),
            col(group_col).eqNullSafe(col("box")),
        )
        .groupBy(group_col, "q1", "median_range", "q3")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.min(when(is_inlier, col(range_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(range_col))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n_values"))).alias("outliers"),
        )
        .select(
            group_col,
            "n_values",
            "q1",
            "median_range",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def price_outliers(registrations: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return known prices more than `factor` times above or below their make's exact median, per model and year."""
    keys = ["make", "model", "model_year", "base_msrp"]
    known_prices = filter_not_null(registrations, "make").filter(col("base_msrp") > 0)
    price_counts = checkpoint(count_by(known_prices, keys, "vehicles"))
    medians = exact_quantiles(
        price_counts, ["make"], "base_msrp", "vehicles", {"make_median": 0.5}
    )

    price = col("base_msrp").cast("double")
    median = col("make_median")
    return (
        price_counts.join(medians, "make")
        .filter((price > factor * median) | (factor * price < median))
        .select(*keys, "make_median", "vehicles")
    )


def approx_range_price_quantiles(
    registrations: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    min_year_rows: int = MIN_YEAR_ROWS,
) -> DataFrame:
    """Estimate percentiles of known ranges and prices per model year and EV type in a single pass.

    Years with fewer than `min_year_rows` rows are excluded.
    """
    probabilities = [pct / 100 for pct in percentiles]
    sketches = [
        struct(
            lit(column).alias("measure_name"),
            count(known(column)).alias("n_values"),
            percentile_approx(known(column), probabilities, SKETCH_ACCURACY).alias(
                "estimates"
            ),
        )
        for column in ("electric_range", "base_msrp")
    ]
    keys = ("model_year", "ev_type")
    group_stats = registrations.groupBy(*keys).agg(
        count("*").alias("vehicles"), array(*sketches).alias("sketches")
    )
    return (
        filter_groups_by_support(group_stats, "model_year", "vehicles", min_year_rows)
        .select(*keys, inline("sketches"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", lit(list(percentiles))[col("index")])
        .select(*keys, "measure_name", "pct", "n_values", "estimate")
    )


def fill_unknown_range(registrations: DataFrame) -> DataFrame:
    """Return the rows with a missing range, imputed with the mean known range of the same model's nearest year.

    The nearest year may be the row's own, and ties resolve to the earlier year. It is computed once per model and
    year on aggregated data, so the individual rows only need an equi-join.
    """
    join_keys = [*_MODEL_KEYS, "model_year"]
    missing_range_df = registrations.filter(
        col("electric_range").isNull() | (col("electric_range") <= 0)
    )
    range_lookup = Lookup(_nearest_known_ranges(registrations), join_keys)
    return range_lookup.join(missing_range_df, "left").select(
        "vehicle_id", *join_keys, "source_year", "filled_range"
    )


def _nearest_known_ranges(registrations: DataFrame) -> DataFrame:
    """Return the nearest `source_year` with known ranges, and their mean as `filled_range`, per model and year."""
    keys = [*_MODEL_KEYS, "model_year"]
    yearly_stats = roll_up(
        with_measures(filter_not_null(registrations, *keys), zero_as_null=True), *keys
    )

    range_struct = struct(
        col("model_year").alias("source_year"), mean_range().alias("filled_range")
    )
    last_known = last(when(col("range_count") > 0, range_struct), ignorenulls=True)
    model_window = Window.partitionBy(*_MODEL_KEYS)
    neighbours = yearly_stats.select(
        *keys,
        last_known.over(model_window.orderBy("model_year")).alias("earlier"),
        last_known.over(model_window.orderBy(desc("model_year"))).alias("later"),
    )

    year = col("model_year").cast("bigint")
    later_is_nearer = col("later.source_year") - year < year - col(
        "earlier.source_year"
    )
    nearest = when(later_is_nearer, col("later")).otherwise(
        coalesce("earlier", "later")
    )
    return neighbours.withColumn("nearest", nearest).select(*keys, "nearest.*")
