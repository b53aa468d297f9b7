"""Compare every exact query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from fleetlens.catalog import discover_queries
from fleetlens.extracts import sql as extracts_sql
from fleetlens.plans import sql as plans_sql
from fleetlens.quality import sql as quality_sql
from fleetlens.updates import sql as updates_sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = (
    vars(plans_sql) | vars(quality_sql) | vars(extracts_sql) | vars(updates_sql)
)

# Approximations, recommendations and ML models. These are tested against error bounds or brute-force results instead.
QUERIES_WITHOUT_SQL = {
    "charging_site_plan",
    "approx_range_price_quantiles",
    "approx_distinct_by_area",
    "frequent_model_utility_pairs",
    "suggest_check_rules",
    "unusual_registration_scores",
    "location_clusters",
    "county_segments",
    "range_model",
    "eligibility_model",
    "expected_eligible_share",
    "adoption_saturation_fit",
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name.upper()]
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_estimates_are_empty_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "supported_year_rows",
        "district_chart_labels",
        "fill_unknown_range",
        "utility_groups",
        "repeated_vehicle_ids",
        "cleansed_registry",
        "extract_intake",
        "merge_registry_updates",
        "refresh_results_from_updates",
        "county_moves",
        "month_end_fleet",
        "public_release_job",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name.upper()]
    )
