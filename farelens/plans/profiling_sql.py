"""DuckDB reference queries for the profiling reports."""

from farelens.plans.shared_sql import SUMMARY, TRIPS, known
from farelens.sources.tables import COLUMN_TYPES

_PROFILED = ("passenger_count", "trip_distance", "total_amount")


def _correlations(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT fleet, '{a}' AS column_a, '{b}' AS column_b, count({a}) AS n,"
        f" nullif(corr({a}, {b}), 'NaN') AS correlation FROM {table} GROUP BY fleet"
        for a in _PROFILED
        for b in _PROFILED
    )


def _description(table: str, column: str, data_type: str) -> str:
    if data_type in ("int", "bigint", "double"):
        expr = known(f"{column}::DOUBLE")
        statistics = (
            f"avg({expr}), stddev_samp({expr}), min({expr}), max({expr}), NULL, NULL"
        )
    else:
        expr = (
            column
            if data_type == "string"
            else f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
        )
        statistics = f"NULL, NULL, NULL, NULL, min({expr}), max({expr})"
    return f"SELECT '{table}', '{column}', count({expr}), {statistics} FROM {table}"


_DESCRIPTIONS = " UNION ALL ".join(
    _description(table, column, data_type)
    for table in ("yellow_trips", "green_trips", "for_hire_rides")
    for column, data_type in COLUMN_TYPES[table].items()
)

DESCRIBE_COLUMNS = f"""
FROM ({_DESCRIPTIONS})
    AS d(table_name, column_name, n, mean, stddev, min_value, max_value, min_text, max_text)
"""

FLEET_PROFILE = f"""
WITH {TRIPS},
listed AS (FROM fleets LEFT JOIN complete USING (fleet)),
sections AS (
    SELECT fleet, unnest(['raw', 'raw', 'raw', 'trimmed', 'trimmed']) AS section,
        unnest(['passenger_count', 'trip_distance', 'total_amount', 'passenger_count',
            'trip_distance']) AS item,
        unnest([passenger_count, trip_distance, total_amount,
            if(in_distance, passenger_count, NULL), if(in_distance, trip_distance, NULL)]) AS value
    FROM listed)
SELECT fleet, section, item, unnest(['min', 'q1', 'median', 'mean', 'q3', 'max']) AS statistic,
    unnest([min_value, q1, median, mean, q3, max_value]) AS value
FROM (SELECT fleet, section, item, {SUMMARY} FROM sections GROUP BY ALL)
UNION ALL
SELECT fleet, 'correlation', column_a, column_b, correlation FROM ({_correlations("listed")})
UNION ALL
SELECT fleet, 'payment', payment_type::VARCHAR, 'n', count(*) FROM complete GROUP BY ALL
"""

MEASURE_SUMMARIES = (
    f"WITH {TRIPS} SELECT fleet, column_name, {SUMMARY} FROM measures GROUP BY ALL"
)

ZONE_TOTAL_QUARTILES = f"""
WITH {TRIPS}
SELECT fleet, pickup_zone_id, {SUMMARY} FROM measures WHERE column_name = 'total_amount'
GROUP BY ALL
"""

PAYMENT_TYPE_COUNTS = f"""
WITH {TRIPS} SELECT fleet, payment_type, count(*) AS n FROM trips GROUP BY ALL
"""

PASSENGER_COUNT_SHARES = f"""
WITH {TRIPS}
SELECT fleet, passenger_count, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY fleet) AS pct
FROM trips GROUP BY fleet, passenger_count
"""

TRAINING_CORRELATIONS = f"""
WITH {TRIPS}, training AS (FROM complete WHERE is_training) {_correlations("training")}
"""

_RANKS = ", ".join(
    f"rank() OVER (PARTITION BY fleet ORDER BY {name})"
    f" + (count(*) OVER (PARTITION BY fleet, {name}) - 1) / 2 AS {name}"
    for name in _PROFILED
)

RANK_CORRELATIONS = f"""
WITH {TRIPS},
ranks AS (FROM fleets LEFT JOIN (SELECT fleet, {_RANKS} FROM complete) USING (fleet))
FROM ({_correlations("ranks")})
WHERE list_position({list(_PROFILED)}, column_a) < list_position({list(_PROFILED)}, column_b)
"""

SCATTER_DENSITY = f"""
WITH {TRIPS}
SELECT fleet, passenger_count, floor(trip_distance)::INT AS distance_bin, count(*) AS n
FROM complete WHERE in_plot GROUP BY ALL
"""
