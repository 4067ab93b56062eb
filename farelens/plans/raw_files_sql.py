"""DuckDB reference queries for the raw file reports."""

from farelens.plans.shared_sql import least_squares

CLASSIFIED_LINES = """
split AS (
    SELECT *, line_text SIMILAR TO '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*' AS well_quoted,
        [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            AS fields
    FROM csv_lines),
headers AS (
    SELECT file_name, fleet, file_role, line_text AS header,
        [trim(name, ' ') FOR name IN fields] AS spelled, [lower(name) FOR name IN spelled] AS names
    FROM split WHERE line_no = 1),
lines AS (
    SELECT split.*, names,
        CASE WHEN line_no = 1 THEN 'header' WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = header THEN 'repeated'
            WHEN well_quoted AND len(fields) = len(names) THEN 'record' ELSE 'malformed' END AS kind
    FROM split LEFT JOIN headers USING (file_name))
"""


def field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def number(expr: str, data_type: str) -> str:
    fraction_pattern = "[0-9]" if data_type == "DOUBLE" else "0"
    numeric_text = (
        rf"regexp_extract({expr}, '^ *(-?[0-9]+(\.{fraction_pattern}+)?) *$', 1)"
    )
    return f"try_cast({numeric_text} AS {data_type})"


CSV_TRIP_LOAD = f"""
WITH {CLASSIFIED_LINES}
SELECT file_name, line_no, fleet, vintage, file_role, {number(field("id"), "BIGINT")} AS id,
    {number(field("passenger_count"), "INT")} AS passenger_count,
    {number(field("trip_distance"), "DOUBLE")} AS trip_distance,
    {number(f"coalesce({field('tip_amount')}, {field('tip_amt')})", "DOUBLE")} AS tip_amount,
    nullif({field("payment_type")}, '') AS payment_raw,
    CASE vintage WHEN 2009 THEN if(payment_raw = 'CREDIT', 1, NULL)
        WHEN 2011 THEN if(payment_raw = 'CRD', 1, NULL)
        ELSE {number("payment_raw", "INT")} END AS payment_type
FROM lines WHERE kind = 'record'
"""

CSV_TIP_PREDICTIONS = f"""
WITH records AS (FROM ({CSV_TRIP_LOAD}) WHERE fleet = 'yellow'),
cards AS (
    SELECT vintage, trip_distance AS x1, passenger_count AS x2, tip_amount AS y FROM records
    WHERE file_role = 'train' AND payment_type = 1 AND x1 + x2 + y IS NOT NULL),
{least_squares("fits", "cards", "vintage")}
SELECT file_name, line_no, vintage, id, b0 + b1 * trip_distance + b2 * passenger_count AS tip_amount
FROM records LEFT JOIN fits USING (vintage) WHERE file_role = 'score'
"""

CSV_FILE_AUDIT = f"""
WITH {CLASSIFIED_LINES},
counts AS (
    SELECT file_name, count(*) FILTER (kind = 'blank') AS n_blank,
        count(*) FILTER (kind = 'repeated') AS n_repeated_header,
        count(*) FILTER (kind = 'malformed') AS n_malformed,
        count(*) FILTER (kind = 'record') AS n_records
    FROM lines GROUP BY file_name)
SELECT counts.*,
    concat_ws(',',
        if(file_role = 'score' AND 'id' NOT IN names, 'id', NULL),
        if('passenger_count' IN names, NULL, 'passenger_count'),
        if(file_role = 'train' AND 'payment_type' NOT IN names, 'payment_type', NULL),
        if(file_role = 'train' AND fleet = 'yellow' AND NOT names && ['tip_amount', 'tip_amt'],
            'tip_amount', NULL),
        if('trip_distance' IN names, NULL, 'trip_distance')) AS missing_columns,
    missing_columns = '' AND n_records > 0 AS usable
FROM counts LEFT JOIN headers USING (file_name)
"""

CSV_SCHEMA_INFERENCE = rf"""
WITH {CLASSIFIED_LINES},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position,
        nullif(trim(unnest(fields), ' '), '') AS value
    FROM lines WHERE kind = 'record')
SELECT file_name, position::INT AS position, column_name,
    CASE WHEN bool_and(value SIMILAR TO '-?\d+') THEN 'integer'
        WHEN bool_and(value SIMILAR TO '-?\d+(\.\d+)?|NaN') THEN 'double'
        WHEN bool_and(value SIMILAR TO '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(value) AS n_values
FROM (
    SELECT file_name, generate_subscripts(spelled, 1) AS position, unnest(spelled) AS column_name
    FROM headers)
LEFT JOIN cells USING (file_name, position) GROUP BY ALL
"""
