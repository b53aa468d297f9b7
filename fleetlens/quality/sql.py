"""The data-quality reports restated as plain SQL (DuckDB dialect), for the tests to compare with."""

from itertools import combinations

from fleetlens import schema
from fleetlens.plans.sql import IS_ELIGIBLE
from fleetlens.quality.cleansing import NAME_COLUMNS
from fleetlens.quality.dependencies import DESCRIPTIVE_COLUMNS

# Column, kind, required share and condition of each row check.
_ROW_CHECKS = (
    ("vehicle_id", "between", 1, "vehicle_id >= 1"),
    ("vin_prefix", "not_null", 1, "vin_prefix IS NOT NULL"),
    ("vin_prefix", "length", 1, "length(vin_prefix) = 10"),
    ("vin_prefix", "pattern", 1, "regexp_full_match(vin_prefix, '[A-Z0-9]+')"),
    ("county", "not_null", 1, "county IS NOT NULL"),
    ("city", "not_null", 1, "city IS NOT NULL"),
    ("state", "not_null", 1, "state IS NOT NULL"),
    ("state", "length", 1, "length(state) = 2"),
    ("state", "pattern", 1, "regexp_full_match(state, '[A-Z][A-Z]')"),
    ("state", "in_set", 1, f"state IN {schema.STATE_CODES}"),
    ("postal_code", "between", 1, "postal_code BETWEEN 0 AND 99999"),
    ("model_year", "between", 1, "model_year BETWEEN 1997 AND 2023"),
    ("make", "not_null", 1, "make IS NOT NULL"),
    ("model", "not_null", 0.99, "model IS NOT NULL"),
    ("ev_type", "in_set", 1, f"ev_type IN {(schema.BATTERY, schema.PLUG_IN_HYBRID)}"),
    (
        "cafv_eligibility",
        "in_set",
        1,
        f"cafv_eligibility IN {(schema.ELIGIBLE, schema.NOT_ELIGIBLE, schema.NOT_RESEARCHED)}",
    ),
    ("electric_range", "between", 1, "electric_range BETWEEN 0 AND 400"),
    ("base_msrp", "between", 1, "base_msrp BETWEEN 0 AND 1000000"),
    ("legislative_district", "between", 0.95, "legislative_district BETWEEN 1 AND 49"),
    ("vehicle_location", "pattern", 0.99, "regexp_matches(vehicle_location, '.[,(].')"),
    ("electric_utility", "length", 0.99, "length(electric_utility) >= 3"),
    (
        "census_tract",
        "pattern",
        0.99,
        "census_tract BETWEEN 10000000000 AND 99999999999",
    ),
)

# A row's list of checks, each with its `ok`: null where there is nothing to evaluate.
VERDICTS = "[{}]".format(
    ", ".join(
        f"struct_pack(check_name := '{column}:{kind}', mostly := {mostly}::DOUBLE, ok := ({condition}), "
        f"value_text := {column}::VARCHAR)"
        for column, kind, mostly, condition in _ROW_CHECKS
    )
)

FAILED_CHECKS = "concat_ws(',', {})".format(
    ", ".join(
        f"CASE WHEN NOT ({condition}) THEN '{column}:{kind}' END"
        for column, kind, _, condition in sorted(
            _ROW_CHECKS, key=lambda check: ":".join(check[:2])
        )
    )
)

CHECK_COUNTS = "count(ok) AS evaluated, count(*) FILTER (NOT ok) AS unexpected"
SUCCESS = "(evaluated = 0 OR (evaluated - unexpected) / evaluated >= mostly)"

_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS text, "
    f"{name if name in schema.INTEGER_COLUMNS else 'NULL'}::BIGINT AS number, count(*) AS n "
    f"FROM registrations GROUP BY {name}"
    for name in schema.REGISTRY_COLUMNS
)

REGISTRY_CHECK_RESULTS = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{column}:{kind}' AS check_name, {CHECK_COUNTS},
                       (evaluated - unexpected) / nullif(evaluated, 0) AS observed,
                       coalesce(observed >= {mostly}::DOUBLE, true) AS success
                FROM (SELECT {condition} AS ok FROM registrations)"""
            for column, kind, mostly, condition in _ROW_CHECKS
        ),
        "SELECT 'table:row_count', NULL, NULL, count(*), count(*) BETWEEN 100000 AND 200000 FROM registrations",
        """SELECT 'vehicle_id:unique_share', NULL, NULL,
                  count(DISTINCT vehicle_id) / nullif(count(vehicle_id), 0) AS observed,
                  coalesce(observed >= 0.999::DOUBLE, true)
           FROM registrations""",
        """SELECT unnest(['table:columns', 'county:type', 'city:type', 'electric_utility:type', 'census_tract:type']),
                  NULL, NULL, NULL, true""",
    ]
)

QUARANTINE_FAILING_ROWS = f"""
SELECT * FROM (SELECT *, {FAILED_CHECKS} AS failed_checks FROM registrations) WHERE failed_checks <> ''
"""

QUARANTINE_EFFECT_BY_YEAR = f"""
SELECT model_year, count(*) AS total, count(*) FILTER ({IS_ELIGIBLE}) / total AS eligible_share,
       avg(electric_range) AS mean_range, count(*) FILTER (accepted) AS accepted_total,
       count(*) FILTER (accepted AND {IS_ELIGIBLE}) / nullif(accepted_total, 0) AS accepted_share,
       avg(electric_range) FILTER (accepted) AS accepted_range, accepted_total >= 500 AS still_supported
FROM (SELECT *, {FAILED_CHECKS} = '' AS accepted FROM registrations)
WHERE model_year IS NOT NULL GROUP BY model_year HAVING count(*) >= 500
"""


def _build_is_valid_sql(name: str) -> str:
    return (
        " AND ".join(
            test
            for column, _, mostly, test in _ROW_CHECKS
            if column == name and mostly == 1
        )
        or "true"
    )


def _build_spelling_correction_sql(name: str) -> str:
    return f"""nullif(first({name}_text) OVER (
        PARTITION BY lower({name}_text)
        ORDER BY ({_build_is_valid_sql(name).replace(name, f"{name}_text")})::INT DESC, {name}_rows DESC, {name}_text
    ), '') AS {name}"""


def _build_null_if_invalid_sql(name: str) -> str:
    return f"CASE WHEN {_build_is_valid_sql(name)} THEN {name} END AS {name}"


_STRIPPED = ", ".join(
    f"trim({name}, E' \\t\\r\\n' || chr(160)) AS {name}_text" for name in NAME_COLUMNS
)
_SPELLING_ROWS = ", ".join(
    f"count(*) OVER (PARTITION BY {name}_text) AS {name}_rows" for name in NAME_COLUMNS
)
_REPAIRED = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM original.{name} THEN '{name}' END"
    for name in sorted(schema.REGISTRY_COLUMNS)
)

CLEANSED_REGISTRY = f"""
WITH counted AS (SELECT *, {_SPELLING_ROWS} FROM (SELECT *, r AS original, {_STRIPPED} FROM registrations r)),
respelt AS (SELECT * REPLACE ({", ".join(map(_build_spelling_correction_sql, NAME_COLUMNS))}) FROM counted)
SELECT * EXCLUDE (original), concat_ws(',', {_REPAIRED}) AS repaired_columns
FROM (SELECT {", ".join(map(_build_null_if_invalid_sql, schema.REGISTRY_COLUMNS))}, original FROM respelt)
QUALIFY original.vehicle_id IS NULL OR row_number() OVER (
    PARTITION BY original.vehicle_id, {", ".join(schema.REGISTRY_COLUMNS)} ORDER BY repaired_columns
) = 1
"""

UNEXPECTED_VALUES_REPORT = f"""
SELECT check_name, value_text, count(*) AS n_rows,
       row_number() OVER (PARTITION BY check_name ORDER BY count(*) DESC, value_text)::INT AS place
FROM (SELECT unnest({VERDICTS}, recursive := true) FROM registrations)
WHERE NOT ok AND value_text IS NOT NULL
GROUP BY check_name, value_text QUALIFY place <= 20
"""

VALIDATION_BY_COUNTY = f"""
WITH per_check AS (
    SELECT state, county, check_name, mostly, {CHECK_COUNTS}, count(*) AS n, count(*) FILTER (failing) AS n_failing
    FROM (
        SELECT state, county, {FAILED_CHECKS} <> '' AS failing, unnest({VERDICTS}, recursive := true)
        FROM registrations
    )
    GROUP BY state, county, check_name, mostly
)
SELECT state, county, max(n) AS n_rows, max(n_failing) AS failing_rows,
       count(*) FILTER (NOT {SUCCESS})::INT AS checks_failed,
       first(check_name ORDER BY unexpected DESC, check_name) FILTER (unexpected > 0) AS worst_check
FROM per_check GROUP BY state, county
"""

RULE_TABLE_VALIDATION = f"""
WITH cells AS ({_CELLS}),
rules AS (
    SELECT rule_id, column_name, rule_kind, allowed_values, regex_text,
           if(NOT isnan(min_value), min_value, '-Infinity'::DOUBLE) AS low,
           if(NOT isnan(max_value), max_value, 'Infinity'::DOUBLE) AS high,
           if(NOT isnan(mostly), mostly, 1) AS mostly,
           column_name IN {schema.REGISTRY_COLUMNS} AND CASE rule_kind
               WHEN 'between' THEN column_name IN {schema.INTEGER_COLUMNS}
               WHEN 'in_set' THEN allowed_values IS NOT NULL
               WHEN 'pattern' THEN try(regexp_matches('', regex_text)) IS NOT NULL
               ELSE rule_kind IN ('not_null', 'length') END AS usable
    FROM check_rules
),
verdicts AS (
    SELECT rule_id, n, CASE
        WHEN rule_kind = 'not_null' THEN text IS NOT NULL
        WHEN text IS NULL THEN NULL
        WHEN rule_kind = 'length' THEN length(text) BETWEEN low AND high
        WHEN rule_kind = 'between' THEN number BETWEEN low AND high
        WHEN rule_kind = 'in_set' THEN list_contains(allowed_values, text)
        ELSE try(regexp_matches(text, regex_text)) END AS ok
    FROM rules JOIN cells USING (column_name) WHERE usable
),
counts AS (
    SELECT rule_id, usable, mostly, coalesce(sum(n) FILTER (ok IS NOT NULL), 0)::BIGINT AS evaluated,
           coalesce(sum(n) FILTER (NOT ok), 0)::BIGINT AS unexpected
    FROM rules LEFT JOIN verdicts USING (rule_id) GROUP BY rule_id, usable, mostly
)
SELECT rule_id, if({SUCCESS}, 'passed', 'failed') AS status, evaluated, unexpected FROM counts WHERE usable
UNION ALL
SELECT rule_id, 'invalid', NULL, NULL FROM counts WHERE NOT usable
"""

COLUMN_PROFILE = f"""
SELECT column_name, coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_null, count(text) AS n_distinct,
       coalesce(min(number)::VARCHAR, min(text)) AS min_text, coalesce(max(number)::VARCHAR, max(text)) AS max_text,
       first(text ORDER BY n DESC, number, text) FILTER (text IS NOT NULL) AS top_text,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM (SELECT unnest({list(schema.REGISTRY_COLUMNS)}) AS column_name) LEFT JOIN ({_CELLS}) USING (column_name)
GROUP BY column_name
"""

_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(schema.REGISTRY_COLUMNS)
)

REPEATED_VEHICLE_IDS = f"""
SELECT vehicle_id, count(*) AS n_rows, count(DISTINCT r) AS distinct_rows,
       concat_ws(',', {_DIFFERING}) AS differing_columns
FROM registrations r WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1
"""

VIN_PREFIX_CONFLICTS = """
SELECT vin_prefix, count(*) OVER prefix AS descriptions, (sum(n) OVER prefix)::BIGINT AS n_rows,
       make, model, model_year, n_rows - n AS conflicting_rows
FROM (
    SELECT vin_prefix, make, model, model_year, count(*) AS n FROM registrations
    WHERE vin_prefix IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
    GROUP BY ALL
)
WINDOW prefix AS (PARTITION BY vin_prefix)
QUALIFY descriptions > 1
    AND row_number() OVER (PARTITION BY vin_prefix ORDER BY n DESC, make, model, model_year) = 1
"""

TRACT_REFERENCE_CHECK = """
SELECT r.state, r.county,
       CASE WHEN r.census_tract IS NULL THEN 'no_tract'
            WHEN t.census_tract IS NULL THEN 'unknown_tract'
            WHEN r.state IS DISTINCT FROM t.state THEN 'other_state'
            WHEN r.county IS DISTINCT FROM t.county THEN 'other_county'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows
FROM registrations r LEFT JOIN census_tracts t ON t.census_tract = r.census_tract GROUP BY ALL
"""

CITY_SPELLING_GROUPS = """
WITH RECURSIVE spellings AS (
    SELECT state, county, city, lower(trim(city, ' ')) AS folded, count(*) AS n_rows FROM registrations
    WHERE state IS NOT NULL AND county IS NOT NULL AND city IS NOT NULL GROUP BY ALL
),
cuts AS (
    SELECT *, substr(folded, 1, cut - 1) || substr(folded, cut + 1) AS shortened
    FROM (SELECT *, unnest(range(1, length(folded) + 2)) AS cut FROM spellings)
),
one_way AS (
    SELECT state, county, a.city, b.city AS partner FROM cuts a JOIN cuts b USING (state, county, cut, shortened)
    UNION
    SELECT a.state, a.county, a.city, b.city
    FROM cuts a JOIN spellings b ON a.state = b.state AND a.county = b.county AND a.shortened = b.folded
),
linked AS MATERIALIZED (SELECT * FROM one_way UNION SELECT state, county, partner, city FROM one_way),
reached(state, county, city, origin) AS (
    SELECT state, county, city, city FROM spellings
    UNION
    SELECT state, county, partner, origin FROM reached JOIN linked USING (state, county, city)
),
grouped AS (
    SELECT state, county, origin, first(city ORDER BY n_rows DESC, city) AS main_city,
           sum(n_rows)::BIGINT AS group_rows
    FROM reached JOIN spellings USING (state, county, city) GROUP BY state, county, origin
)
SELECT s.state, s.county, s.city, s.n_rows, main_city, group_rows
FROM spellings s JOIN grouped g ON g.state = s.state AND g.county = s.county AND g.origin = s.city
"""

_VALUE_PAIRS = " UNION ALL ".join(
    f"""SELECT '{one}' AS one, '{other}' AS other, {one}::VARCHAR AS x, {other}::VARCHAR AS y, count(*) AS n
        FROM registrations WHERE {one} IS NOT NULL AND {other} IS NOT NULL GROUP BY {one}, {other}"""
    for one, other in combinations(DESCRIPTIVE_COLUMNS, 2)
)

COLUMN_DEPENDENCIES = f"""
WITH counted AS MATERIALIZED ({_VALUE_PAIRS}),
pairs AS (FROM counted UNION ALL SELECT other, one, y, x, n FROM counted),
by_first AS (
    SELECT one, other, sum(n) AS n_rows, count(*) AS from_values, sum(n - kept) AS violating
    FROM (SELECT one, other, sum(n) AS n, max(n) AS kept FROM pairs GROUP BY one, other, x) GROUP BY one, other
),
by_second AS (
    SELECT one, other, sum(n) - max(n) AS baseline
    FROM (SELECT one, other, sum(n) AS n FROM pairs GROUP BY one, other, y) GROUP BY one, other
),
names AS (SELECT unnest({list(DESCRIPTIVE_COLUMNS)}) AS name)
SELECT one AS from_column, other AS to_column, coalesce(n_rows, 0)::BIGINT AS n_rows,
       coalesce(from_values, 0) AS from_values, coalesce(violating, 0)::BIGINT AS violating_rows,
       coalesce(baseline, 0)::BIGINT AS baseline_rows, (baseline - violating) / nullif(baseline, 0) AS strength
FROM (SELECT a.name AS one, b.name AS other FROM names a JOIN names b ON a.name <> b.name)
LEFT JOIN by_first USING (one, other) LEFT JOIN by_second USING (one, other)
"""
