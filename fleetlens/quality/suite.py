"""The validation suite for a registry snapshot."""

from pyspark.sql.types import LongType, StringType

from fleetlens import schema
from fleetlens.quality.checks import (
    Between,
    Check,
    ColumnSet,
    InSet,
    Length,
    NotNull,
    OfType,
    Pattern,
    RowCheck,
    RowCount,
    UniqueShare,
)

# Bounds, patterns and allowed values for each column. `mostly` sets the minimum pass rate.
ROW_CHECKS: tuple[RowCheck, ...] = (
    Between("vehicle_id", 1),
    NotNull("vin_prefix"),
    Length("vin_prefix", 10, 10),
    Pattern("vin_prefix", r"\A[A-Z0-9]+\z"),
    NotNull("county"),
    NotNull("city"),
    NotNull("state"),
    Length("state", 2, 2),
    Pattern("state", r"\A[A-Z]{2}\z"),
    InSet("state", schema.STATE_CODES),
    Between("postal_code", 0, 99_999),
    Between("model_year", schema.FIRST_MODEL_YEAR, schema.LAST_MODEL_YEAR),
    NotNull("make"),
    NotNull("model", mostly=0.99),
    InSet("ev_type", (schema.BATTERY, schema.PLUG_IN_HYBRID)),
    InSet(
        "cafv_eligibility",
        (schema.ELIGIBLE, schema.NOT_ELIGIBLE, schema.NOT_RESEARCHED),
    ),
    Between("electric_range", 0, schema.MAX_RANGE),
    Between("base_msrp", 0, 1_000_000),
    Between("legislative_district", 1, 49, mostly=0.95),
    Pattern("vehicle_location", r"[^\n][,(][^\n]", mostly=0.99),
    Length("electric_utility", 3, mostly=0.99),
    Pattern("census_tract", r"\A[0-9]{11}\z", mostly=0.99),
)

# Minimum and maximum row count of a complete snapshot.
EXPECTED_ROWS = (100_000, 200_000)


def build_registry_suite(
    expected_rows: tuple[int, int] = EXPECTED_ROWS,
) -> tuple[Check, ...]:
    """Build the suite of 22 row-level and seven table-level checks."""
    return (
        RowCount(*expected_rows),
        ColumnSet(schema.REGISTRY_COLUMNS),
        *ROW_CHECKS,
        UniqueShare("vehicle_id", 0.999, 1.0),
        OfType("county", StringType()),
        OfType("city", StringType()),
        OfType("electric_utility", StringType()),
        OfType("census_tract", LongType()),
    )
