"""Range and eligibility estimates for the many unresearched (unlabelled) vehicles.

Both depend mostly on the vehicle model and change slowly from year to year. The estimate for a model year is
therefore a weighted average over that model's labelled years, with weights that decay with distance in years. It is
shrunk towards the make's estimate, which is in turn shrunk towards the EV type's and then the global one. Models with
few or no labels thus fall back on their parent levels, and estimates always stay within the range of the labels.
"""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fleetlens.operators.filters import filter_not_null, filter_groups_by_support
from fleetlens.operators.reuse import checkpoint
from fleetlens.plans.tally import MIN_YEAR_ROWS
from fleetlens.schema import (
    ELIGIBLE,
    FIRST_MODEL_YEAR,
    LAST_MODEL_YEAR,
    MAX_RANGE,
    NOT_ELIGIBLE,
)
from fleetlens.sources.results import store, write_result

logger = logging.getLogger(__name__)

HELD_OUT_YEAR = 2019

# Decay factor applied to a labelled year's weight for each year of distance from the target year.
YEAR_DECAY = 0.25

# Prior strength: the parent level's estimate counts as this many labelled rows.
PRIOR_ROWS = 1.0

GROUP = ("make", "model", "ev_type", "model_year")
_FAMILY_HIERARCHY = ("ev_type", "make", "model")


@dataclass(frozen=True)
class NearbyYearsModel:
    """A fitted model, stored as a table of smoothed means per vehicle family and model year.

    A family is a prefix of the (EV type, make, model) hierarchy, from all vehicles down to a single model.
    """

    means: DataFrame

    @classmethod
    def fit(cls, groups: DataFrame, target_years: Column) -> Self:
        """Fit means for the `target_years` array from the output of `aggregate_labelled_groups`.

        Each group is weighted by the square root of its labelled row count.
        """
        year_distance = F.abs(col("target").cast("bigint") - col("model_year"))
        weight = sqrt("labelled_rows") * F.pow(YEAR_DECAY, year_distance)
        mean = try_divide(
            F.sum(weight * col("label_sum") / col("labelled_rows")), F.sum(weight)
        )
        return cls(
            _with_families(groups.filter(col("labelled_rows") > 0))
            .withColumn("target", explode(target_years))
            .groupBy("family", col("target").alias("model_year"))
            .agg(mean.alias("mean"), F.sum("labelled_rows").alias("support"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        schema = "family array<string>, model_year int, mean double, support bigint"
        return cls(spark.read.schema(schema).parquet(path))

    def save(self, path: str) -> None:
        """Write the model as Parquet, overwriting any existing model."""
        write_result(self.means, path)

    def predict(self, groups: DataFrame) -> DataFrame:
        """Add an `estimate` column to distinct groups. It is null only if the model had no training data."""

        def shrink(parent: Column, level: Column) -> Column:
            weight = level["support"] / (level["support"] + PRIOR_ROWS)
            return coalesce(
                parent + weight * (level["mean"] - parent), level["mean"], parent
            )

        top_down_levels = sort_array(
            collect_list(struct(size("family"), "mean", "support"))
        )
        return (
            _with_families(groups)
            .join(self.means, ["family", "model_year"], "left")
            .groupBy(*groups.columns)
            .agg(
                aggregate(top_down_levels, lit(None).cast("double"), shrink).alias(
                    "estimate"
                )
            )
        )


def estimate_range(
    registrations: DataFrame, model_dir: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Train on valid electric ranges and return `predicted_range` per make, model, EV type and valid model year."""
    label = when(col("electric_range").between(1, MAX_RANGE), col("electric_range"))
    scored = train_and_score(
        aggregate_labelled_groups(registrations, label), model_dir, held_out_year
    )
    return scored.select(
        *GROUP,
        "vehicles",
        "labelled_rows",
        _clamp_estimate(1, MAX_RANGE).alias("predicted_range"),
    )


def estimate_eligibility(
    registrations: DataFrame, model_dir: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Train on rows with known eligibility and return `p_eligible` per make, model, EV type and valid model year."""
    scored = train_and_score(
        aggregate_labelled_groups(registrations, _eligibility_label()),
        model_dir,
        held_out_year,
    )
    return scored.select(
        *GROUP, "vehicles", "labelled_rows", _clamp_estimate(0, 1).alias("p_eligible")
    )


def expected_eligible_share(
    registrations: DataFrame, min_year_rows: int = MIN_YEAR_ROWS
) -> DataFrame:
    """Return the recorded and expected eligible share for each model year with at least `min_year_rows` vehicles.

    The recorded share drops in recent years because eligibility research lags behind. The expected share counts
    each vehicle of unknown eligibility at its predicted probability of being eligible, trained on all years.
    """
    groups = checkpoint(aggregate_labelled_groups(registrations, _eligibility_label()))
    total = F.sum("vehicles")
    eligible = zeroifnull(F.sum("label_sum"))
    unresearched = col("vehicles") - col("labelled_rows")
    supported_groups = filter_groups_by_support(
        groups, "model_year", "vehicles", min_year_rows
    )
    years = [
        row.model_year
        for row in supported_groups.select("model_year").distinct().collect()
    ]
    return (
        NearbyYearsModel.fit(groups, lit(years).cast("array<int>"))
        .predict(supported_groups)
        .groupBy("model_year")
        .agg(
            total.alias("total"),
            F.sum(unresearched).alias("unresearched"),
            (eligible / total).alias("recorded_share"),
            ((eligible + F.sum(unresearched * _clamp_estimate(0, 1))) / total).alias(
                "expected_share"
            ),
        )
        .orderBy("model_year")
    )


def aggregate_labelled_groups(registrations: DataFrame, label: Column) -> DataFrame:
    """Aggregate the per-group statistics for training and evaluation. Rows with a non-null `label` are labelled."""
    return (
        filter_not_null(registrations, "model_year")
        .groupBy(*GROUP)
        .agg(
            count("*").alias("vehicles"),
            count(label).alias("labelled_rows"),
            F.sum(label).cast("double").alias("label_sum"),
            F.sum(label * label).cast("double").alias("label_squares"),
        )
    )


def train_and_score(groups: DataFrame, model_dir: str, held_out_year: int) -> DataFrame:
    """Train on valid model years except `held_out_year`, then score all valid years with the saved model.

    Writes the `model` and its `evaluation` on the held-out year to `model_dir`, and logs the evaluation metrics.
    """
    groups = checkpoint(
        groups.filter(col("model_year").between(FIRST_MODEL_YEAR, LAST_MODEL_YEAR))
    )
    valid_years = sequence(lit(FIRST_MODEL_YEAR), lit(LAST_MODEL_YEAR))
    is_held_out = col("model_year") == held_out_year
    NearbyYearsModel.fit(groups.filter(~is_held_out), valid_years).save(
        f"{model_dir}/model"
    )

    model = NearbyYearsModel.load(groups.sparkSession, f"{model_dir}/model")
    scored = checkpoint(model.predict(groups))
    evaluation = store(
        prediction_error(scored.filter(is_held_out)), f"{model_dir}/evaluation"
    )
    logger.info(
        "Error on model year %d: %s", held_out_year, evaluation.first().asDict()
    )
    return scored


def prediction_error(scored: DataFrame) -> DataFrame:
    """Return one row with the RMSE over labelled rows and the baseline RMSE of predicting their mean per EV type."""
    n_labelled = col("labelled_rows")
    label_sum = col("label_sum")
    sum_squares = col("label_squares")
    estimate = col("estimate")
    by_type = scored.groupBy("ev_type").agg(
        F.sum(n_labelled).alias("labelled_rows"),
        F.sum(
            sum_squares - 2 * estimate * label_sum + n_labelled * estimate**2
        ).alias("error"),
        (
            F.sum(sum_squares) - try_divide(F.sum(label_sum) ** 2, F.sum(n_labelled))
        ).alias("baseline_error"),
    )

    def compute_rmse(error_col: str) -> Column:
        return sqrt(F.abs(try_divide(F.sum(error_col), F.sum(n_labelled))))

    return by_type.agg(
        zeroifnull(F.sum(n_labelled)).alias("labelled_rows"),
        compute_rmse("error").alias("rmse"),
        compute_rmse("baseline_error").alias("baseline_rmse"),
    )


def _eligibility_label() -> Column:
    eligibility = col("cafv_eligibility")
    return when(eligibility == ELIGIBLE, 1).when(eligibility == NOT_ELIGIBLE, 0)


def _with_families(groups: DataFrame) -> DataFrame:
    families = (
        array(*_FAMILY_HIERARCHY[:depth]).cast("array<string>")
        for depth in range(len(_FAMILY_HIERARCHY) + 1)
    )
    return groups.withColumn("family", explode(array(*families)))


def _clamp_estimate(low: float, high: float) -> Column:
    """Clamp the estimate to the label bounds to remove any floating-point overshoot."""
    estimate = col("estimate")
    return when(estimate < low, low).when(estimate > high, high).otherwise(estimate)
