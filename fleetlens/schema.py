"""Schemas for the registry and related tables, plus the valid values and ranges of registry columns."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Name, type and CSV header of each registry column.
_COLUMN_SPECS = (
    ("vehicle_id", LongType(), "DOL Vehicle ID"),
    ("vin_prefix", StringType(), "VIN (1-10)"),
    ("county", StringType(), "County"),
    ("city", StringType(), "City"),
    ("state", StringType(), "State"),
    ("postal_code", IntegerType(), "Postal Code"),
    ("model_year", IntegerType(), "Model Year"),
    ("make", StringType(), "Make"),
    ("model", StringType(), "Model"),
    ("ev_type", StringType(), "Electric Vehicle Type"),
    (
        "cafv_eligibility",
        StringType(),
        "Clean Alternative Fuel Vehicle (CAFV) Eligibility",
    ),
    ("electric_range", IntegerType(), "Electric Range"),
    ("base_msrp", IntegerType(), "Base MSRP"),
    ("legislative_district", IntegerType(), "Legislative District"),
    ("vehicle_location", StringType(), "Vehicle Location"),
    ("electric_utility", StringType(), "Electric Utility"),
    ("census_tract", LongType(), "2020 Census Tract"),
)

REGISTRY_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type, _ in _COLUMN_SPECS]
)
REGISTRY_COLUMNS = tuple(REGISTRY_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in REGISTRY_SCHEMA if field.dataType == StringType()
)
INTEGER_COLUMNS = tuple(name for name in REGISTRY_COLUMNS if name not in TEXT_COLUMNS)
CSV_HEADERS = {name: header for name, _, header in _COLUMN_SPECS}
SHORT_NAMES = {header: name for name, _, header in _COLUMN_SPECS}

# Corrupt record column: holds the raw CSV line when it has too few or too many fields.
RAGGED_LINE = "ragged_line"

# Composite key for a county, since county names are not unique across states.
COUNTY_KEYS = ("state", "county")

# Columns used by the analyses, in projection order.
PROJECTED_COLUMNS = (
    "model_year",
    "make",
    "model",
    "ev_type",
    "cafv_eligibility",
    "electric_range",
    "base_msrp",
    "county",
    "city",
    "state",
    "legislative_district",
    "electric_utility",
)

UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("update_kind", StringType()),
        StructField("effective_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *REGISTRY_SCHEMA.fields,
    ]
)

EXTRACT_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

CENSUS_TRACTS_SCHEMA = StructType(
    [
        StructField("census_tract", LongType()),
        StructField("state", StringType()),
        StructField("county", StringType()),
        StructField("households", IntegerType()),
    ]
)

CHECK_RULES_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("column_name", StringType()),
        StructField("rule_kind", StringType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("allowed_values", ArrayType(StringType())),
        StructField("regex_text", StringType()),
        StructField("mostly", DoubleType()),
    ]
)

# Postal abbreviations of the 50 states and the District of Columbia.
STATE_CODES = tuple(
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND "
    "OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC".split()
)

# Valid values of `ev_type`.
BATTERY = "Battery Electric Vehicle (BEV)"
PLUG_IN_HYBRID = "Plug-in Hybrid Electric Vehicle (PHEV)"

# Valid values of `cafv_eligibility`.
ELIGIBLE = "Clean Alternative Fuel Vehicle Eligible"
NOT_ELIGIBLE = "Not eligible due to low battery range"
NOT_RESEARCHED = "Eligibility unknown as battery range has not been researched"

# Inclusive bounds for a plausible model year and electric range (in miles).
FIRST_MODEL_YEAR = 1997
LAST_MODEL_YEAR = 2023
MAX_RANGE = 400
