"""Query entry points that run each analysis against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.release import run_release
from fleetlens.plans import (
    analytics,
    charging,
    charts,
    geography,
    market,
    ranges_and_prices,
    utilities,
)
from fleetlens.plans.tally import with_measures
from fleetlens.session import new_scratch_path
from fleetlens.sources import tables
from fleetlens.sources.results import store


def projected_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve columns used by the analyses and return the stored rows."""
    projected = analytics.select_analysis_columns(tables.registrations(spark, data_dir))
    return store(projected, new_scratch_path(spark, "projected_registry"))


def rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per model year and flag the years that meet the minimum row count."""
    return analytics.rows_per_year(_load_measures(spark, data_dir))


def year_filter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row count and model years included in the yearly analyses."""
    return analytics.year_filter_summary(_load_measures(spark, data_dir))


def supported_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations from the model years that meet the minimum row count."""
    return analytics.supported_year_rows(tables.registrations(spark, data_dir))


def make_volume_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per state, model year and make."""
    return analytics.make_volume_by_state_year(_load_measures(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three states by vehicle count."""
    return analytics.top_states(_load_measures(spark, data_dir))


def leading_makes_in_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each make's total in the top three states, partitioned by state, and return the stored rows."""
    make_totals = analytics.leading_makes_in_top_states(_load_measures(spark, data_dir))
    stored = store(
        make_totals,
        new_scratch_path(spark, "leading_makes_in_top_states"),
        folder_per="state",
    )
    return stored.orderBy("state", stored.make_vehicles.desc(), "make")


def volume_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count battery electric and plug-in hybrid vehicles per model year."""
    return analytics.volume_by_year_type(_load_measures(spark, data_dir))


def mean_range_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean electric range per model year and EV type."""
    return analytics.mean_range_by_year_type(_load_measures(spark, data_dir))


def volume_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per county."""
    return analytics.volume_by_county(_load_measures(spark, data_dir))


def mean_price_by_year_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean list price per model year and make."""
    return analytics.mean_price_by_year_make(_load_measures(spark, data_dir))


def mean_range_by_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean electric range per CAFV eligibility status."""
    return analytics.mean_range_by_eligibility(_load_measures(spark, data_dir))


def volume_by_model_utility_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per make, model, electric utility and EV type."""
    return analytics.volume_by_model_utility_type(_load_measures(spark, data_dir))


def volume_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per legislative district."""
    return analytics.volume_by_district(_load_measures(spark, data_dir))


def recent_mean_range_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's mean electric range over the last five model years."""
    return analytics.recent_mean_range_by_make(_load_measures(spark, data_dir))


def eligible_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of CAFV-eligible vehicles per model year."""
    return analytics.eligible_share_by_year(_load_measures(spark, data_dir))


def state_map_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per state for the map chart."""
    return charts.state_map_totals(make_volume_by_state_year(spark, data_dir))


def top_makes_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five makes per model year in each of the top three states."""
    return charts.top_makes_by_state_year(make_volume_by_state_year(spark, data_dir))


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty counties by vehicle count."""
    return charts.top_counties(volume_by_county(spark, data_dir))


def priciest_makes_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean prices for the ten most expensive makes, excluding known outliers."""
    return charts.priciest_makes_series(mean_price_by_year_make(spark, data_dir))


def top_models_in_top_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common models in each of the five largest utility areas."""
    return charts.top_models_in_top_utilities(
        volume_by_model_utility_type(spark, data_dir)
    )


def top_models_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common models per EV type."""
    return charts.top_models_by_type(volume_by_model_utility_type(spark, data_dir))


def district_chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district counts with chart labels and sort positions."""
    return charts.district_chart_labels(volume_by_district(spark, data_dir))


def top_recent_range_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makes by mean range over the last five model years."""
    return charts.top_recent_range_makes(recent_mean_range_by_make(spark, data_dir))


def eligible_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CAFV-eligible share for the charted model years."""
    return charts.eligible_share_series(eligible_share_by_year(spark, data_dir))


def make_share_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's market share and year-over-year volume growth per state."""
    return market.make_share_growth(_load_measures(spark, data_dir))


def county_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's cumulative adoption by model year."""
    return market.county_adoption_curve(_load_measures(spark, data_dir))


def county_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per county and forecast its volume for the next model year."""
    return market.county_volume_forecast(_load_measures(spark, data_dir))


def known_range_and_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean range and price per year and make, treating zeros as missing."""
    return ranges_and_prices.known_range_and_price_means(
        tables.registrations(spark, data_dir)
    )


def range_box_by_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of electric range per CAFV eligibility status."""
    return ranges_and_prices.range_box_by_eligibility(
        tables.registrations(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices that are far from their make's median and skew its means."""
    return ranges_and_prices.price_outliers(tables.registrations(spark, data_dir))


def approx_range_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of known range and price per model year and EV type."""
    return ranges_and_prices.approx_range_price_quantiles(
        tables.registrations(spark, data_dir)
    )


def fill_unknown_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ranges from the same model's nearest year with a known range."""
    return ranges_and_prices.fill_unknown_range(tables.registrations(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet metrics by city, county and state, with subtotals and a grand total."""
    return geography.geography_rollup(tables.registrations(spark, data_dir))


def approx_distinct_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of vehicle IDs and VIN prefixes per county, per state and overall."""
    return geography.approx_distinct_by_area(tables.registrations(spark, data_dir))


def tract_adoption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicles per 1,000 households for each census tract, ranked within its county."""
    tracts = tables.census_tracts(spark, data_dir)
    return geography.tract_adoption_rate(tables.registrations(spark, data_dir), tracts)


def location_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per grid cell for a heat map."""
    return geography.location_grid_density(tables.registrations(spark, data_dir))


def vehicle_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high vehicle density, regardless of city and county boundaries."""
    return geography.vehicle_hotspots(tables.registrations(spark, data_dir))


def charging_site_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to twenty charging sites in build order, each covering the most additional vehicles within 5 km."""
    return charging.charging_site_plan(tables.registrations(spark, data_dir))


def public_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the publishable k-anonymous vehicle groups (k = 5) and the suppressed rows."""
    return run_release(
        tables.registrations(spark, data_dir), new_scratch_path(spark, "release")
    )


def utility_company_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that each individual utility company may serve."""
    return utilities.utility_company_volume(tables.registrations(spark, data_dir))


def utility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group utility companies whose service areas overlap."""
    return utilities.utility_groups(tables.registrations(spark, data_dir))


def frequent_model_utility_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent (model, utility) pairs without computing counts for every pair."""
    return utilities.frequent_model_utility_pairs(tables.registrations(spark, data_dir))


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_measures(tables.registrations(spark, data_dir))
