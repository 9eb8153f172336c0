"""DuckDB SQL equivalents of the CSV ingestion queries."""

from tallystar.plans.sql import LINE_COLUMNS
from tallystar.retail import ORDER_LINES

_DECLARED = ", ".join(
    f"({position}, '{field.name}', '{field.type.simpleString()}', {field.max_length or 'NULL'})"
    for position, field in enumerate(ORDER_LINES.fields)
)
_FIELD = '"(?:[^"]|"")*"|[^",]*'

# Shared parsing CTEs: `fields` has one row per field; `cells` has one row per declared column of a well-formed line.
_PARSED = rf"""
WITH declared(place, column_name, type, max_length) AS (VALUES {_DECLARED}),
texts AS (
    SELECT file_name, line_no,
           IF(line_no = 1, nullif(regexp_replace(line_text, '^\x{{FEFF}}', ''), ''), line_text) AS line
    FROM export_lines
),
split AS (
    SELECT file_name, line_no, regexp_extract_all(line || ',', '({_FIELD}),', 1) AS parts
    FROM texts WHERE regexp_full_match(line, '({_FIELD})(,({_FIELD}))*')
),
fields AS (
    SELECT file_name, line_no, width, field_no, IF(part[1] = '"', replace(part[2:-2], '""', '"'), part) AS value
    FROM (SELECT *, len(parts) AS width, unnest(parts) AS part, generate_subscripts(parts, 1) AS field_no FROM split)
),
headers AS (
    SELECT file_name, width, field_no, value AS header,
           trim(regexp_replace(lower(value), '[^\p{{L}}\p{{Nd}}]+', '_', 'g'), '_') AS column_name
    FROM fields WHERE line_no = 1
),
usable AS (
    SELECT file_name FROM headers JOIN declared USING (column_name) GROUP BY 1
    HAVING count(*) = {len(ORDER_LINES.fields)} AND count(DISTINCT column_name) = count(*)
),
cells AS (
    SELECT file_name, line_no, place, column_name, type, nullif(value, '') AS value, CASE
        WHEN value = '' THEN NULL
        WHEN type = 'string' THEN IF(length(value) > max_length, 'too_long', NULL)
        WHEN type = 'date' THEN IF(
            regexp_full_match(value, '\d{{4}}-\d\d-\d\d') AND value >= '0001' AND try_cast(value AS DATE) IS NOT NULL,
            NULL, 'unparsable')
        WHEN NOT regexp_full_match(value, IF(type LIKE '%int', '-?\d+', '-?\d+(\.\d+)?')) THEN 'unparsable'
        WHEN type = 'int' AND try_cast(value AS INT) IS NULL
          OR type = 'bigint' AND try_cast(value AS BIGINT) IS NULL
          OR type LIKE 'decimal%' AND coalesce(
              abs(round(try_cast(regexp_extract(value, '^-?\d+(\.\d{{1,5}})?') AS DECIMAL(38, 5)), 4))
                  >= IF(type = 'decimal(5,4)', 10, 100000000), true)
        THEN 'out_of_range' END AS fault
    FROM fields JOIN usable USING (file_name) JOIN headers USING (file_name, width, field_no)
    JOIN declared USING (column_name)
    WHERE line_no <> 1
)"""

_PIVOTED = ", ".join(
    f"try_cast(max(IF(column_name = '{field.name}', value, NULL)) AS {field.type.simpleString()}) AS {field.name}"
    for field in ORDER_LINES.fields
)

ACCEPTED_LINES = f"{_PARSED} SELECT file_name, line_no, {_PIVOTED} FROM cells GROUP BY 1, 2 HAVING count(fault) = 0"

LOADED_LINES = f"SELECT {LINE_COLUMNS} FROM ({ACCEPTED_LINES})"

REJECTED_LINES = f"""{_PARSED},
verdicts AS (
    SELECT file_name, line_no, arg_min(column_name, place) FILTER (fault IS NOT NULL) AS column_name
    FROM cells GROUP BY 1, 2
)
SELECT e.file_name, e.line_no,
       CASE WHEN u.file_name IS NULL THEN 'header' WHEN v.line_no IS NULL THEN 'shape' ELSE 'value' END AS reason,
       v.column_name, e.line_text
FROM export_lines e
LEFT JOIN usable u ON u.file_name = e.file_name
LEFT JOIN verdicts v ON v.file_name = e.file_name AND v.line_no = e.line_no
WHERE e.line_no <> 1 AND (v.line_no IS NULL OR v.column_name IS NOT NULL)"""

HEADER_FIELDS = f"""{_PARSED}
SELECT file_name, field_no::INT AS field_no, header, column_name,
       column_name IN (SELECT column_name FROM declared) AS is_declared,
       count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM headers"""

FILE_CONFORMANCE = f"""{_PARSED},
files AS (SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines FROM export_lines GROUP BY 1),
names AS (SELECT file_name, column_name, count(*) AS times FROM headers GROUP BY 1, 2),
listed AS (
    SELECT file_name, data_lines,
        (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM declared
         WHERE column_name NOT IN (SELECT column_name FROM names n WHERE n.file_name = f.file_name)) AS missing_columns,
        (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
         FROM names n SEMI JOIN declared USING (column_name)
         WHERE n.file_name = f.file_name AND times > 1) AS repeated_columns,
        (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
         FROM names n ANTI JOIN declared USING (column_name)
         WHERE n.file_name = f.file_name AND column_name <> '') AS dropped_columns
    FROM files f
)
SELECT *, missing_columns = '' AND repeated_columns = '' AS usable FROM listed"""

INVALID_VALUE_COUNTS = f"""{_PARSED}
SELECT column_name,
       count(*) FILTER (fault = 'too_long') AS too_long,
       count(*) FILTER (fault = 'unparsable') AS unparsable,
       count(*) FILTER (fault = 'out_of_range') AS out_of_range
FROM declared LEFT JOIN cells USING (column_name) GROUP BY 1"""

NUMERIC_PRECISION = rf"""{_PARSED},
digits AS (
    SELECT column_name, file_name, line_no,
           length(ltrim(split_part(value, '.', 1), '-0')) AS whole,
           length(rtrim(split_part(value, '.', 2), '0')) AS part
    FROM cells WHERE regexp_full_match(value, '-?\d+(\.\d+)?')
)
SELECT column_name, count(line_no) AS numbers, count(*) FILTER (part > 0) AS fractional,
       coalesce(max(whole), 0)::INT AS max_integer_digits, coalesce(max(part), 0)::INT AS max_fraction_digits,
       count(DISTINCT file_name) FILTER (part > 0)
           - count(DISTINCT file_name) FILTER (part > 0 AND line_no BETWEEN 2 AND 101) AS misleading_files
FROM declared LEFT JOIN digits USING (column_name)
WHERE type NOT IN ('string', 'date') GROUP BY 1"""
