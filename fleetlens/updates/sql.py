"""Reference SQL (DuckDB dialect) that the tests compare the update feed queries against."""

from fleetlens.schema import REGISTRY_COLUMNS
from fleetlens.updates.drift import MONITORED_COLUMNS

MERGE_REGISTRY_UPDATES = f"""
WITH latest AS (
    SELECT * FROM registry_updates WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY effective_at DESC, update_id DESC) = 1
)
SELECT {", ".join(REGISTRY_COLUMNS)}, update_id AS last_update_id FROM latest WHERE update_kind <> 'remove'
UNION ALL
SELECT {", ".join(REGISTRY_COLUMNS)}, NULL FROM registrations ANTI JOIN latest USING (vehicle_id)
"""

REFRESH_RESULTS_FROM_UPDATES = f"""
WITH merged AS ({MERGE_REGISTRY_UPDATES}),
revised AS (
    SELECT model_year, ev_type, count(*) AS vehicles, avg(electric_range) AS mean_range FROM merged
    WHERE model_year IN (SELECT model_year FROM merged GROUP BY model_year HAVING count(*) >= 500)
    GROUP BY model_year, ev_type
)
SELECT revised.*, vehicles - coalesce(n, 0) AS vehicle_change
FROM revised
LEFT JOIN (SELECT model_year, ev_type, count(*) AS n FROM registrations GROUP BY ALL) original
    ON original.model_year = revised.model_year AND original.ev_type IS NOT DISTINCT FROM revised.ev_type
"""

VEHICLE_HISTORY = """
WITH instants AS (
    SELECT *, CASE WHEN update_kind <> 'remove' THEN [state, county, city, electric_utility] END AS whereabouts
    FROM registry_updates WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, effective_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM instants
    QUALIFY whereabouts IS DISTINCT FROM lag(whereabouts) OVER (PARTITION BY vehicle_id ORDER BY effective_at)
)
SELECT vehicle_id, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY vehicle_id ORDER BY effective_at) AS valid_to,
       state, county, city, electric_utility
FROM changes QUALIFY update_kind <> 'remove'
"""

COUNTY_MOVES = f"""
SELECT o.state AS from_state, o.county AS from_county, n.state AS to_state, n.county AS to_county,
       count(DISTINCT vehicle_id) AS vehicles
FROM registrations o JOIN ({MERGE_REGISTRY_UPDATES}) n USING (vehicle_id)
WHERE last_update_id IS NOT NULL
  AND (o.state || o.county || n.state || n.county) IS NOT NULL
  AND (o.state <> n.state OR o.county <> n.county)
GROUP BY ALL
"""

MONTH_END_FLEET = """
WITH dated AS (
    SELECT *, date_trunc('month', effective_at)::DATE AS own_month FROM registry_updates WHERE vehicle_id IS NOT NULL
),
months AS (SELECT list(DISTINCT own_month) FROM dated),
latest AS (
    SELECT * FROM (SELECT *, unnest((SELECT * FROM months)) AS month_start FROM dated)
    WHERE own_month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, vehicle_id ORDER BY effective_at DESC, update_id DESC) = 1
),
original AS (SELECT vehicle_id, state, county, unnest((SELECT * FROM months)) AS month_start FROM registrations)
SELECT month_start, state, county, count(*) AS vehicles
FROM (
    SELECT month_start, state, county FROM latest WHERE update_kind <> 'remove'
    UNION ALL
    SELECT month_start, state, county FROM original ANTI JOIN latest USING (month_start, vehicle_id)
)
GROUP BY ALL
"""

_WATCHED = f"unnest({list(MONITORED_COLUMNS)}) AS column_name, unnest([{', '.join(MONITORED_COLUMNS)}]) AS value"

MONTHLY_VALUE_DRIFT = f"""
WITH incoming AS (
    SELECT date_trunc('month', effective_at)::DATE AS month_start, {_WATCHED}
    FROM (SELECT DISTINCT * FROM registry_updates WHERE update_kind <> 'remove')
),
known AS (SELECT column_name, value, count(*) AS n FROM (SELECT {_WATCHED} FROM registrations) GROUP BY ALL),
sides AS (
    SELECT month_start, column_name, value, 1 AS in_month, 0 AS in_registry FROM incoming
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT month_start) FROM incoming)), column_name, value, 0, n FROM known
),
counts AS (
    SELECT month_start, column_name, value, sum(in_month) AS month_rows, sum(in_registry) AS registry_rows,
           sum(sum(in_month)) OVER (PARTITION BY month_start, column_name)::BIGINT AS n_updates
    FROM sides GROUP BY month_start, column_name, value
)
SELECT month_start, column_name, n_updates,
       sum(abs(month_rows / n_updates - registry_rows / (SELECT nullif(count(*), 0) FROM registrations))) / 2
           AS distance,
       count(value) FILTER (registry_rows = 0) AS new_values
FROM counts GROUP BY month_start, column_name, n_updates
"""
