"""Reference implementations of the analyses in DuckDB SQL, querying the tables by name.

These queries define the expected results and are not optimized. The tests compare the Spark plans against them.
"""

from fleetlens.schema import BATTERY, PROJECTED_COLUMNS

SUPPORTED = """
supported_years AS (
    SELECT model_year FROM registrations WHERE model_year IS NOT NULL GROUP BY model_year HAVING count(*) >= 500
),
supported AS (SELECT * FROM registrations WHERE model_year IN (SELECT model_year FROM supported_years))
"""

IS_ELIGIBLE = "contains(cafv_eligibility, 'Eligible')"

_CELLS = r"""
points AS (
    SELECT ev_type, try_cast(point.lon AS DOUBLE) AS lon, try_cast(point.lat AS DOUBLE) AS lat
    FROM (
        SELECT ev_type, regexp_extract(
            vehicle_location, '^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$', ['lon', 'lat']
        ) AS point
        FROM registrations
    )
),
placed AS (
    SELECT ev_type,
           CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90 THEN floor(64 * lon)::INT END AS cell_x,
           CASE WHEN abs(lon) <= 180 AND abs(lat) <= 90 THEN floor(64 * lat)::INT END AS cell_y
    FROM points
)
"""

_COMPANIES = """
lists AS (SELECT electric_utility, count(*) AS n FROM registrations GROUP BY electric_utility),
named AS (
    SELECT DISTINCT electric_utility, n, trim(piece, ' ') AS company
    FROM (SELECT *, unnest(string_split(electric_utility, '|')) AS piece FROM lists)
    WHERE trim(piece, ' ') <> ''
)
"""

PROJECTED_REGISTRY = f"SELECT {', '.join(PROJECTED_COLUMNS)} FROM registrations"

ROWS_PER_YEAR = """
SELECT model_year, count(*) AS n_rows, model_year IS NOT NULL AND count(*) >= 500 AS supported
FROM registrations GROUP BY model_year
"""

YEAR_FILTER_SUMMARY = f"""
WITH {SUPPORTED}
SELECT (SELECT count(*) FROM registrations) AS n_rows, count(*) AS supported_rows,
       count(DISTINCT model_year) AS supported_years, min(model_year) AS first_year, max(model_year) AS latest_year
FROM supported
"""

SUPPORTED_YEAR_ROWS = (
    f"WITH {SUPPORTED} SELECT {', '.join(PROJECTED_COLUMNS)} FROM supported"
)

MAKE_VOLUME_BY_STATE_YEAR = f"""
WITH {SUPPORTED} SELECT state, model_year, make, count(*) AS vehicles FROM supported GROUP BY ALL
"""

TOP_STATES = f"""
WITH {SUPPORTED}
SELECT state, count(*) AS state_vehicles,
       row_number() OVER (ORDER BY count(*) DESC, state NULLS FIRST)::INT AS place
FROM supported GROUP BY state QUALIFY place <= 3
"""

LEADING_MAKES_IN_TOP_STATES = f"""
WITH {SUPPORTED}
SELECT state, make, count(*) AS make_vehicles
FROM supported WHERE state IN (SELECT state FROM ({TOP_STATES})) GROUP BY ALL
"""

VOLUME_BY_YEAR_TYPE = f"""
WITH {SUPPORTED} SELECT model_year, ev_type, count(*) AS vehicles FROM supported GROUP BY ALL
"""

MEAN_RANGE_BY_YEAR_TYPE = f"""
WITH {SUPPORTED} SELECT model_year, ev_type, avg(electric_range) AS mean_range FROM supported GROUP BY ALL
"""

VOLUME_BY_COUNTY = (
    "SELECT county, count(*) AS vehicles FROM registrations GROUP BY county"
)

MEAN_PRICE_BY_YEAR_MAKE = f"""
WITH {SUPPORTED}
SELECT model_year, make, avg(base_msrp) AS mean_price FROM supported WHERE base_msrp IS NOT NULL GROUP BY ALL
"""

MEAN_RANGE_BY_ELIGIBILITY = """
SELECT cafv_eligibility, avg(electric_range) AS mean_range
FROM registrations WHERE electric_range IS NOT NULL GROUP BY cafv_eligibility
"""

VOLUME_BY_MODEL_UTILITY_TYPE = """
SELECT make, model, electric_utility, ev_type, count(*) AS vehicles FROM registrations GROUP BY ALL
"""

VOLUME_BY_DISTRICT = (
    "SELECT legislative_district, count(*) AS vehicles FROM registrations GROUP BY ALL"
)

RECENT_MEAN_RANGE_BY_MAKE = f"""
WITH {SUPPORTED}
SELECT make, avg(electric_range) AS mean_range
FROM supported WHERE model_year >= (SELECT max(model_year) - 4 FROM supported_years) GROUP BY make
"""

ELIGIBLE_SHARE_BY_YEAR = f"""
WITH {SUPPORTED}
SELECT model_year, count(*) AS total, count(*) FILTER ({IS_ELIGIBLE}) AS eligible,
       eligible / total AS eligible_share
FROM supported GROUP BY model_year
"""

STATE_MAP_TOTALS = f"""
WITH {SUPPORTED} SELECT state, count(*) AS vehicles FROM supported WHERE state IS NOT NULL GROUP BY state
"""

TOP_MAKES_BY_STATE_YEAR = f"""
SELECT *, dense_rank() OVER (PARTITION BY state, model_year ORDER BY vehicles DESC)::INT AS make_rank
FROM ({MAKE_VOLUME_BY_STATE_YEAR})
WHERE state IN (SELECT state FROM ({STATE_MAP_TOTALS}) ORDER BY vehicles DESC, state LIMIT 3)
QUALIFY make_rank <= 5
"""

TOP_COUNTIES = f"""
SELECT *, row_number() OVER (ORDER BY vehicles DESC, county NULLS FIRST)::INT AS place
FROM ({VOLUME_BY_COUNTY}) QUALIFY place <= 20
"""

PRICIEST_MAKES_SERIES = f"""
SELECT *, dense_rank() OVER (ORDER BY make_mean DESC, make)::INT AS place
FROM (
    SELECT make, model_year, mean_price, avg(mean_price) OVER (PARTITION BY make) AS make_mean
    FROM ({MEAN_PRICE_BY_YEAR_MAKE})
    WHERE make IS NOT NULL AND NOT (make IN ('FISKER', 'QUORVANE') AND model_year = 2012)
)
QUALIFY place <= 10
"""

TOP_MODELS_IN_TOP_UTILITIES = f"""
SELECT electric_utility,
       row_number() OVER (
           PARTITION BY electric_utility
           ORDER BY vehicles DESC, make NULLS FIRST, model NULLS FIRST, ev_type NULLS FIRST
       )::INT AS place,
       if(length(electric_utility) > 40, left(electric_utility, 40) || '...', electric_utility) AS utility_short,
       make, model, ev_type, vehicles
FROM ({VOLUME_BY_MODEL_UTILITY_TYPE})
WHERE electric_utility IN (
    SELECT electric_utility FROM registrations WHERE electric_utility IS NOT NULL
    GROUP BY electric_utility ORDER BY count(*) DESC, electric_utility LIMIT 5
)
QUALIFY place <= 5
"""

TOP_MODELS_BY_TYPE = """
SELECT ev_type, model, count(*) AS vehicles,
       row_number() OVER (PARTITION BY ev_type ORDER BY count(*) DESC, model)::INT AS place
FROM registrations WHERE ev_type IS NOT NULL AND model IS NOT NULL
GROUP BY ev_type, model QUALIFY place <= 10
"""

DISTRICT_CHART_LABELS = f"""
SELECT coalesce(legislative_district::VARCHAR, 'Not Washington') AS district_label, vehicles,
       row_number() OVER (ORDER BY legislative_district NULLS LAST)::INT AS place
FROM ({VOLUME_BY_DISTRICT})
"""

TOP_RECENT_RANGE_MAKES = f"""
SELECT *, row_number() OVER (ORDER BY mean_range DESC NULLS LAST, make NULLS FIRST)::INT AS place
FROM ({RECENT_MEAN_RANGE_BY_MAKE}) QUALIFY place <= 10
"""

ELIGIBLE_SHARE_SERIES = (
    f"SELECT * FROM ({ELIGIBLE_SHARE_BY_YEAR}) WHERE model_year BETWEEN 2011 AND 2023"
)

MAKE_SHARE_GROWTH = f"""
WITH {SUPPORTED},
volumes AS (SELECT * FROM ({MAKE_VOLUME_BY_STATE_YEAR}) WHERE state IS NOT NULL AND make IS NOT NULL)
SELECT v.*, v.vehicles / sum(v.vehicles) OVER (PARTITION BY v.state, v.model_year) AS share,
       CASE WHEN v.model_year - 1 IN (SELECT model_year FROM supported_years)
            THEN coalesce(earlier.vehicles, 0) END AS previous_vehicles,
       (v.vehicles - earlier.vehicles) / earlier.vehicles AS growth
FROM volumes v
LEFT JOIN volumes earlier
    ON earlier.state = v.state AND earlier.make = v.make AND earlier.model_year = v.model_year - 1
"""

COUNTY_ADOPTION_CURVE = f"""
WITH {SUPPORTED},
volumes AS (
    SELECT state, county, model_year, count(*) AS n
    FROM supported WHERE state IS NOT NULL AND county IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT state, county, unnest((SELECT list(model_year) FROM supported_years)) AS model_year
    FROM (SELECT DISTINCT state, county FROM volumes)
)
SELECT state, county, model_year, coalesce(n, 0) AS vehicles,
       sum(coalesce(n, 0)) OVER (PARTITION BY state, county ORDER BY model_year)::BIGINT AS cumulative,
       cumulative / sum(n) OVER (PARTITION BY state, county) AS cumulative_share
FROM calendar LEFT JOIN volumes USING (state, county, model_year)
"""

COUNTY_VOLUME_FORECAST = f"""
WITH series AS (SELECT *, max(model_year) OVER () + 1 AS forecast_year FROM ({COUNTY_ADOPTION_CURVE}))
SELECT state, county, if(count(*) = 1, 0, regr_slope(vehicles, model_year)) AS slope, forecast_year,
       greatest(0, avg(vehicles) + slope * (forecast_year - avg(model_year))) AS forecast
FROM series WHERE model_year >= forecast_year - 5
GROUP BY state, county, forecast_year HAVING sum(vehicles) > 0
"""

KNOWN_RANGE_AND_PRICE_MEANS = f"""
WITH {SUPPORTED}
SELECT model_year, make, count(*) AS vehicles,
       count(*) FILTER (electric_range > 0) AS known_ranges,
       avg(electric_range) FILTER (electric_range > 0) AS mean_known_range,
       count(*) FILTER (base_msrp > 0) AS known_prices,
       avg(base_msrp) FILTER (base_msrp > 0) AS mean_known_price
FROM supported GROUP BY model_year, make
"""

RANGE_BOX_BY_ELIGIBILITY = """
WITH boxed AS (
    SELECT cafv_eligibility, electric_range,
           quantile_cont(electric_range, 0.25) OVER class AS q1,
           quantile_cont(electric_range, 0.5) OVER class AS median_range,
           quantile_cont(electric_range, 0.75) OVER class AS q3,
           electric_range BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM registrations WHERE electric_range IS NOT NULL
    WINDOW class AS (PARTITION BY cafv_eligibility)
)
SELECT cafv_eligibility, count(*) AS n_values, q1, median_range, q3,
       min(electric_range) FILTER (inside) AS whisker_low, max(electric_range) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY cafv_eligibility, q1, median_range, q3
"""

PRICE_OUTLIERS = """
SELECT make, model, model_year, base_msrp, make_median, count(*) AS vehicles
FROM (
    SELECT *, median(base_msrp::DOUBLE) OVER (PARTITION BY make) AS make_median
    FROM registrations WHERE make IS NOT NULL AND base_msrp > 0
)
WHERE base_msrp > 3 * make_median OR 3 * base_msrp::BIGINT < make_median
GROUP BY ALL
"""

FILL_UNKNOWN_RANGE = """
WITH known AS (
    SELECT make, model, ev_type, model_year AS source_year, avg(electric_range) AS filled_range
    FROM registrations WHERE electric_range > 0 AND model_year IS NOT NULL GROUP BY ALL
),
nearest AS (
    SELECT * FROM (SELECT DISTINCT make, model, ev_type, model_year FROM registrations)
    JOIN known USING (make, model, ev_type)
    QUALIFY row_number() OVER (
        PARTITION BY make, model, ev_type, model_year ORDER BY abs(source_year::BIGINT - model_year), source_year
    ) = 1
)
SELECT vehicle_id, make, model, ev_type, model_year, source_year, filled_range
FROM registrations LEFT JOIN nearest USING (make, model, ev_type, model_year)
WHERE coalesce(electric_range, 0) <= 0
"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(state, county, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'total' END AS area_level,
       state, county, city, count(*) AS vehicles, count(*) FILTER (ev_type = '{BATTERY}') AS battery_vehicles,
       count(DISTINCT make) AS makes, avg(electric_range) AS mean_range
FROM registrations GROUP BY ROLLUP (state, county, city) HAVING count(*) > 0
"""

DISTINCT_BY_AREA = """
SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'total' END AS area_level,
       state, county, count(vehicle_id) AS id_rows,
       count(DISTINCT vehicle_id) AS ids, count(DISTINCT vin_prefix) AS vin_prefixes
FROM registrations GROUP BY ROLLUP (state, county) HAVING count(*) > 0
"""

TRACT_ADOPTION_RATE = """
WITH rates AS (
    SELECT t.census_tract, t.state, t.county, count(r.census_tract) AS vehicles,
           CASE WHEN t.households > 0 THEN 1000 * vehicles / t.households END AS per_1000_households
    FROM census_tracts t LEFT JOIN registrations r ON r.census_tract = t.census_tract
    GROUP BY t.census_tract, t.state, t.county, t.households
)
SELECT *, CASE WHEN per_1000_households IS NOT NULL THEN
    rank() OVER (PARTITION BY state, county ORDER BY per_1000_households DESC NULLS LAST)::INT END AS county_rank
FROM rates
"""

LOCATION_GRID_DENSITY = f"""
WITH {_CELLS}
SELECT cell_x, cell_y, count(*) AS vehicles, count(*) FILTER (ev_type = '{BATTERY}') AS battery_vehicles
FROM placed GROUP BY cell_x, cell_y
"""

VEHICLE_HOTSPOTS = f"""
WITH RECURSIVE {_CELLS},
cells AS (SELECT cell_x AS x, cell_y AS y, count(*) AS n FROM placed WHERE cell_x IS NOT NULL GROUP BY ALL),
dense AS (SELECT * FROM cells WHERE n >= (SELECT avg(n) FROM cells)),
around AS (
    SELECT x, y, near_x, unnest([y - 1, y, y + 1]) AS near_y
    FROM (SELECT x, y, unnest([x - 1, x, x + 1]) AS near_x FROM dense)
),
touching AS MATERIALIZED (SELECT a.* FROM around a JOIN dense d ON d.x = a.near_x AND d.y = a.near_y),
reached(x, y, origin) AS (
    SELECT x, y, [x, y] FROM touching GROUP BY x, y HAVING min([near_x, near_y]) = [x, y]
    UNION
    SELECT t.near_x, t.near_y, r.origin FROM reached r JOIN touching t USING (x, y)
)
SELECT least_cell[1] AS cell_x, least_cell[2] AS cell_y, count(*) AS cells,
       sum(n)::BIGINT AS vehicles, max(n) AS peak_vehicles
FROM dense JOIN (SELECT x, y, min(origin) AS least_cell FROM reached GROUP BY x, y) USING (x, y)
GROUP BY least_cell
"""

UTILITY_COMPANY_VOLUME = f"""
WITH {_COMPANIES}
SELECT company, sum(n)::BIGINT AS vehicles, sum(if(listed = 1, n, 0))::BIGINT AS sole_vehicles,
       sum(n / listed) AS apportioned
FROM (SELECT *, count(*) OVER (PARTITION BY electric_utility) AS listed FROM named) GROUP BY company
"""

UTILITY_GROUPS = f"""
WITH RECURSIVE {_COMPANIES},
linked AS MATERIALIZED (
    SELECT DISTINCT a.company, b.company AS partner FROM named a JOIN named b USING (electric_utility)
),
reached(company, origin) AS (
    SELECT company, company FROM linked GROUP BY company HAVING min(partner) = company
    UNION
    SELECT l.partner, r.origin FROM reached r JOIN linked l USING (company)
),
members AS (SELECT company, min(origin) AS group_name FROM reached GROUP BY company),
served AS (
    SELECT group_name, sum(n)::BIGINT AS group_vehicles
    FROM (SELECT DISTINCT group_name, electric_utility, n FROM named JOIN members USING (company))
    GROUP BY group_name
)
SELECT company, group_name, count(*) OVER (PARTITION BY group_name) AS group_companies, group_vehicles
FROM members JOIN served USING (group_name)
"""


def _build_release_level_sql(rows: str, level: str, area_columns: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(area_level, CASE WHEN count(DISTINCT vehicle_id) OVER (
        PARTITION BY area_level, {area_columns} make, model, model_year, ev_type
    ) >= 5 THEN '{level}' END) AS area_level) FROM {rows}"""


PUBLIC_RELEASE_JOB = f"""
WITH waiting AS (SELECT *, NULL::VARCHAR AS area_level FROM registrations),
cities AS ({_build_release_level_sql("waiting", "city", "state, county, city,")}),
counties AS ({_build_release_level_sql("cities", "county", "state, county,")}),
states AS ({_build_release_level_sql("counties", "state", "state,")}),
released AS ({_build_release_level_sql("states", "anywhere", "")})
SELECT area_level, if(area_level <> 'anywhere', state, NULL) AS state,
       if(area_level IN ('city', 'county'), county, NULL) AS county, if(area_level = 'city', city, NULL) AS city,
       make, model, model_year, ev_type, count(*) AS vehicles, count(DISTINCT vehicle_id) AS distinct_ids
FROM released WHERE area_level IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'withheld', NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*), count(DISTINCT vehicle_id)
FROM released WHERE area_level IS NULL HAVING count(*) > 0
"""
