"""Reporting job: build the table for each chart from the stored results."""

from pyspark.sql import SparkSession

from fleetlens.jobs.analytics import write_from_results
from fleetlens.jobs.outputs import SKIPPED, Outcome, Output, unchanged
from fleetlens.plans import charts

_MAKE_VOLUMES = "make_volume_by_state_year"
_MODEL_VOLUMES = "volume_by_model_utility_type"

CHART_TABLES = (
    Output("state_map_totals", _MAKE_VOLUMES, charts.state_map_totals, "vehicles"),
    Output(
        "top_makes_by_state_year",
        _MAKE_VOLUMES,
        charts.top_makes_by_state_year,
        "vehicles",
    ),
    Output("volume_by_year_type", "volume_by_year_type", unchanged, "vehicles"),
    Output(
        "mean_range_by_year_type", "mean_range_by_year_type", unchanged, "mean_range"
    ),
    Output("top_counties", "volume_by_county", charts.top_counties, "vehicles"),
    Output(
        "priciest_makes_series",
        "mean_price_by_year_make",
        charts.priciest_makes_series,
        "mean_price",
    ),
    Output(
        "mean_range_by_eligibility",
        "mean_range_by_eligibility",
        unchanged,
        "mean_range",
    ),
    Output(
        "top_models_in_top_utilities",
        _MODEL_VOLUMES,
        charts.top_models_in_top_utilities,
        "vehicles",
    ),
    Output("top_models_by_type", _MODEL_VOLUMES, charts.top_models_by_type, "vehicles"),
    Output(
        "district_chart_labels",
        "volume_by_district",
        charts.district_chart_labels,
        "vehicles",
    ),
    Output(
        "top_recent_range_makes",
        "recent_mean_range_by_make",
        charts.top_recent_range_makes,
        "mean_range",
    ),
    Output(
        "eligible_share_series",
        "eligible_share_by_year",
        charts.eligible_share_series,
        "eligible_share",
    ),
)


def run_charts(spark: SparkSession, result_dir: str, output_dir: str) -> list[Outcome]:
    """Overwrite each chart table. One with a missing source or no rows is written empty and marked as skipped."""
    return write_from_results(
        spark, CHART_TABLES, result_dir, output_dir, without_rows=SKIPPED
    )
