"""Physical plan tests for scalability: scan counts, column pruning, and partial aggregation before shuffles."""

import re

import pytest

from fleetlens.catalog import discover_queries
from fleetlens.quality.quarantine import passing_rows
from fleetlens.sources.registry_csv import read_registry
from tests.support import final_plan, make_vehicle, write_csv

QUERIES = discover_queries()

COLUMNS_READ = {
    "eligible_share_by_year": "model_year cafv_eligibility",
    "make_volume_by_state_year": "state model_year make",
    "top_makes_by_state_year": "state model_year make",
    "top_states": "state model_year",
    "mean_range_by_year_type": "model_year ev_type electric_range",
    "priciest_makes_series": "model_year make base_msrp",
    "top_counties": "county",
    "top_models_in_top_utilities": "make model ev_type electric_utility",
    "geography_rollup": "county city state make ev_type electric_range",
    "location_grid_density": "ev_type vehicle_location",
}


def parse_scan_columns(plan):
    """Return the columns read by each Parquet file scan in the plan."""
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


@pytest.mark.parametrize(("name", "columns"), COLUMNS_READ.items())
def test_query_scans_once_and_prunes_unused_columns(spark, sample_dir, name, columns):
    assert parse_scan_columns(final_plan(QUERIES[name](spark, sample_dir))) == [
        columns.split()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "registry_check_results",
        "rule_table_validation",
        "validation_by_county",
        "vehicle_history",
    ],
)
def test_query_scans_once_and_partially_aggregates_before_shuffle(
    spark, sample_dir, name
):
    plan = final_plan(QUERIES[name](spark, sample_dir))
    assert len(parse_scan_columns(plan)) == 1
    below_first_shuffle = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "partial_" in below_first_shuffle
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_row_checks_are_not_pushed_down_to_csv_scan(spark, tmp_path):
    registry_df = read_registry(
        spark, write_csv(tmp_path / "registry.csv", [make_vehicle()])
    )
    assert "DataFilters: []" in final_plan(passing_rows(registry_df))
