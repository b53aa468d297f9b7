"""Entry points that run the data-quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.quality import (
    anomalies,
    cleansing,
    consistency,
    dependencies,
    profile,
    quarantine,
    rules,
    suggestions,
    validation,
)
from fleetlens.quality.suite import ROW_CHECKS, build_registry_suite
from fleetlens.schema import COUNTY_KEYS
from fleetlens.session import new_scratch_path
from fleetlens.sources import tables


def registry_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 29 checks on the stored registry, for snapshots that are no longer delivered as CSV."""
    return validation.validate(
        tables.registrations(spark, data_dir), build_registry_suite()
    )


def quarantine_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted and quarantined rows, and return the quarantined rows with their failed checks."""
    output_dir = new_scratch_path(spark, "quarantine")
    _, quarantined = quarantine.split_and_store(
        tables.registrations(spark, data_dir), output_dir
    )
    return quarantined


def quarantine_effect_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly metrics before and after excluding rows that fail a check."""
    return quarantine.quarantine_effect_by_year(tables.registrations(spark, data_dir))


def cleansed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry, standardize name spellings and set invalid values to null."""
    return cleansing.cleanse(tables.registrations(spark, data_dir))


def unexpected_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unexpected values for each check."""
    return validation.unexpected_values(
        tables.registrations(spark, data_dir), ROW_CHECKS
    )


def validation_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality by county to locate the source of invalid rows."""
    return validation.quality_by_group(
        tables.registrations(spark, data_dir), ROW_CHECKS, COUNTY_KEYS
    )


def rule_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the registry against the rule table maintained by data stewards."""
    return rules.evaluate_rules(
        tables.registrations(spark, data_dir), tables.check_rules(spark, data_dir)
    )


def suggest_check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bounds, value sets, patterns and pass-rate thresholds from the registry data."""
    return suggestions.suggest_rules(tables.registrations(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min, max and mode of every registry column."""
    return profile.column_profile(tables.registrations(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between registry columns to find candidate cross-column checks."""
    return dependencies.column_dependencies(tables.registrations(spark, data_dir))


def repeated_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vehicle IDs and report whether their rows are identical or conflicting."""
    return consistency.repeated_vehicle_ids(tables.registrations(spark, data_dir))


def vin_prefix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VIN prefixes recorded with more than one make, model or year."""
    return consistency.vin_prefix_conflicts(tables.registrations(spark, data_dir))


def tract_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each registration's census tract, state and county against the tract reference table."""
    tracts = tables.census_tracts(spark, data_dir)
    return consistency.check_tract_references(
        tables.registrations(spark, data_dir), tracts
    )


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspellings and case variants of city names to the most frequent spelling in their county."""
    return consistency.city_spelling_groups(tables.registrations(spark, data_dir))


def unusual_registration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations that pass every check but have an anomalous combination of values."""
    return anomalies.find_anomalous_registrations(tables.registrations(spark, data_dir))
