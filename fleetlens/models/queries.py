"""Entry points that train and apply each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.models import clustering, estimation, saturation
from fleetlens.session import new_scratch_path
from fleetlens.sources import tables


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicle locations into twenty compact regions for charging infrastructure planning."""
    return clustering.location_clusters(tables.registrations(spark, data_dir))


def county_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties into four segments by fleet composition."""
    return clustering.county_segments(tables.registrations(spark, data_dir))


def range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate electric range for all vehicles with a model trained on the researched ones."""
    model_dir = new_scratch_path(spark, "range_model")
    return estimation.estimate_range(tables.registrations(spark, data_dir), model_dir)


def eligibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate eligibility probabilities with a model trained on researched vehicles."""
    model_dir = new_scratch_path(spark, "eligibility_model")
    return estimation.estimate_eligibility(
        tables.registrations(spark, data_dir), model_dir
    )


def expected_eligible_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible share per model year, adjusted for unresearched vehicles."""
    return estimation.expected_eligible_share(tables.registrations(spark, data_dir))


def adoption_saturation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an adoption S-curve per county to estimate the level and timing of fleet saturation."""
    tracts = tables.census_tracts(spark, data_dir)
    return saturation.adoption_saturation_fit(
        tables.registrations(spark, data_dir), tracts
    )
