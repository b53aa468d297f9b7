"""The work on delivered files restated as plain SQL (DuckDB dialect), for the tests to compare with."""

from fleetlens.quality.sql import FAILED_CHECKS
from fleetlens.schema import (
    CSV_HEADERS,
    INTEGER_COLUMNS,
    REGISTRY_SCHEMA,
    REGISTRY_COLUMNS,
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_EXPECTED = str(list(CSV_HEADERS.values()))

_LINES = f"""
records AS (
    SELECT *, if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS record
    FROM extract_lines
),
split AS MATERIALIZED (
    SELECT file_id, line_no, line_text,
           CASE WHEN record <> '' AND regexp_full_match(record, '{_FIELD}(,{_FIELD})*') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(record || ',', '{_FIELD},', 1)
           ] END AS fields
    FROM records
),
files AS (
    SELECT file_id, line_text AS first_line, fields AS header
    FROM (SELECT DISTINCT file_id FROM split) LEFT JOIN (SELECT * FROM split WHERE line_no = 1) USING (file_id)
),
data_lines AS (
    SELECT file_id, line_no, header, fields, coalesce(len(fields) = len(header), false) AS well_formed
    FROM split JOIN files USING (file_id)
    WHERE line_no <> 1 AND line_text <> '' AND line_text IS DISTINCT FROM first_line
)
"""

_TYPES = {field.name: field.dataType.simpleString() for field in REGISTRY_SCHEMA}
_TEXTS = ", ".join(
    f"nullif(fields[list_position(header, '{header}')], '') AS {name}"
    for name, header in CSV_HEADERS.items()
)
_BAD_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND (NOT regexp_full_match({name}, '[+-]?[0-9]+') "
    f"OR try_cast({name} AS {_TYPES[name]}) IS NULL))"
    for name in INTEGER_COLUMNS
)
_VALUES = ", ".join(
    f"CASE WHEN status = 'loaded' THEN try_cast({name} AS {_TYPES[name]}) END AS {name}"
    for name in REGISTRY_COLUMNS
)

LOAD_CSV_EXTRACTS = f"""
WITH {_LINES}
SELECT file_id, line_no, status, {_VALUES}
FROM (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed' WHEN {_BAD_NUMBER} THEN 'bad_number'
                   ELSE 'loaded' END AS status
    FROM (SELECT file_id, line_no, well_formed, {_TEXTS} FROM data_lines)
)
"""

EXTRACT_INTAKE = f"""
WITH screened AS (
    SELECT *, status = 'loaded' AND {FAILED_CHECKS} = '' AS sound FROM ({LOAD_CSV_EXTRACTS})
),
ranked AS (
    SELECT *, vehicle_id IS NULL
        OR row_number() OVER (PARTITION BY sound, vehicle_id ORDER BY file_id DESC, line_no DESC) = 1 AS is_last
    FROM screened
)
SELECT file_id, count(*) FILTER (status <> 'loaded') AS rejected,
       count(*) FILTER (status = 'loaded' AND NOT sound) AS quarantined,
       count(*) FILTER (sound AND NOT is_last) AS superseded, count(*) FILTER (sound AND is_last) AS accepted
FROM (SELECT DISTINCT file_id FROM extract_lines) LEFT JOIN ranked USING (file_id) GROUP BY file_id
"""

EXTRACT_FILE_CHECKS = f"""
WITH {_LINES},
compared AS (
    SELECT file_id,
           list_sort([name FOR name IN {_EXPECTED} IF NOT list_contains(coalesce(header, []), name)]) AS missing,
           list_sort(list_distinct([name FOR name IN coalesce(header, []) IF name NOT IN {_EXPECTED}])) AS extra
    FROM files
)
SELECT file_id, count(line_no) AS data_lines, count(*) FILTER (NOT well_formed) AS malformed_lines,
       coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       coalesce(array_to_string(extra, '|'), '') AS extra_columns, len(missing) + len(extra) = 0 AS columns_match
FROM compared LEFT JOIN data_lines USING (file_id) GROUP BY file_id, missing, extra
"""

INFER_EXTRACT_SCHEMA = f"""
WITH {_LINES},
named AS (SELECT file_id, generate_subscripts(header, 1)::INT AS field_no, unnest(header) AS header_name FROM files),
cells AS (
    SELECT *, regexp_full_match(text, '[+-]?[0-9]+') AS whole
    FROM (
        SELECT file_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS text
        FROM data_lines WHERE well_formed
    )
    WHERE text <> ''
)
SELECT file_id, field_no, header_name, count(text) AS n_values,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       {list(_TYPES.values())}[list_position({_EXPECTED}, header_name)] AS declared_type
FROM named LEFT JOIN cells USING (file_id, field_no) GROUP BY file_id, field_no, header_name
"""

DISTRICT_LABELS_FROM_TEXT = f"""
WITH {_LINES},
districts AS (
    SELECT nullif(fields[list_position(header, 'Legislative District')], '') AS text,
           CASE WHEN regexp_full_match(trim(text, ' '), '-?[0-9]{{1,9}}([.][0-9]+)?')
                THEN split_part(trim(text, ' '), '.', 1)::INT END AS number,
           coalesce(number::VARCHAR, text, 'Not Washington') AS district_label
    FROM data_lines WHERE well_formed
)
SELECT district_label, count(*) AS vehicles,
       row_number() OVER (ORDER BY number NULLS LAST, district_label)::INT AS place
FROM districts GROUP BY district_label, number
"""
