"""DuckDB SQL equivalents of the cleaning reports."""

from farelens.plans.shared_sql import TRIPS

_STUDY_COLUMNS = """
    fleet, record_id, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
    payment_type
"""
_UNCLEANED = """(
    SELECT 'yellow' AS fleet, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'green' AS fleet, * FROM green_trips)
"""

PREVIEW_TRIPS = f"""
SELECT fleet, record_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    fare_amount, tip_amount, total_amount, payment_type
FROM {_UNCLEANED} QUALIFY row_number() OVER (PARTITION BY fleet ORDER BY record_id) <= 6
"""

STUDY_COLUMNS = f"SELECT {_STUDY_COLUMNS} FROM {_UNCLEANED}"

TRIP_SAMPLE = f"""
{STUDY_COLUMNS} WHERE ('0x' || md5('1:' || record_id)[:8])::BIGINT / 4294967296 >= 0.95
"""

COMPLETE_TRIPS = f"WITH {TRIPS} SELECT {_STUDY_COLUMNS} FROM complete"

TRIMMED_TRIPS = f"{COMPLETE_TRIPS} WHERE in_distance"

CLEAN_TRIPS = f"""
WITH {TRIPS}
SELECT {_STUDY_COLUMNS}, in_plot, in_distance, in_total, payment_type IN (1, 2) AS card_or_cash
FROM complete
"""

CLEANING_FUNNEL = f"""
WITH {TRIPS},
verdicts AS (
    SELECT fleet, unnest(['plot', 'distance', 'total']) AS preset,
        unnest([in_plot, in_distance, in_total]) AS kept,
        c.passenger_count <= 0
            OR unnest([c.trip_distance, c.trip_distance, c.total_amount]) <= 0 AS low,
        record_id
    FROM fleets LEFT JOIN trips USING (fleet) LEFT JOIN complete AS c USING (fleet, record_id))
SELECT fleet, preset, count(record_id) AS n_trips,
    count(record_id) FILTER (kept IS NULL) AS n_incomplete, count(*) FILTER (low) AS n_too_low,
    count(*) FILTER (NOT low AND NOT kept) AS n_too_high, count(*) FILTER (kept) AS n_kept
FROM verdicts GROUP BY ALL
"""

MISSING_VALUE_PATTERNS = f"""
WITH {TRIPS}
SELECT fleet,
    concat_ws(',',
        if(passenger_count IS NULL, 'passenger_count', NULL),
        if(trip_distance IS NULL, 'trip_distance', NULL),
        if(fare_amount IS NULL, 'fare_amount', NULL),
        if(tip_amount IS NULL, 'tip_amount', NULL),
        if(total_amount IS NULL, 'total_amount', NULL),
        if(payment_type IS NULL, 'payment_type', NULL)) AS pattern,
    count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY fleet) AS pct,
    avg(trip_distance) AS mean_distance, avg(total_amount) AS mean_total
FROM trips GROUP BY fleet, pattern
"""

OUTLIER_TRIPS = f"""
WITH {TRIPS},
fences AS (
    SELECT fleet, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM measures WHERE column_name IN ('trip_distance', 'total_amount')
    GROUP BY fleet, column_name)
SELECT fleet, record_id, column_name, value, if(value < low, 'low', 'high') AS side,
    if(value < low, low, high) AS fence
FROM measures JOIN fences USING (fleet, column_name)
WHERE value < low - 1e-6 OR value > high + 1e-6
"""

TRAIN_TEST_SPLIT = f"""
WITH {TRIPS} SELECT fleet, record_id, if(is_training, 'training', 'test') AS split FROM trips
"""

SPLIT_BALANCE = f"""
WITH {TRIPS}
SELECT fleet, column_name,
    count(value) FILTER (is_training) AS n_train,
    avg(value) FILTER (is_training) AS mean_train,
    stddev_samp(value) FILTER (is_training) AS stddev_train,
    count(value) FILTER (NOT is_training) AS n_test,
    avg(value) FILTER (NOT is_training) AS mean_test,
    stddev_samp(value) FILTER (NOT is_training) AS stddev_test,
    (mean_train - mean_test) / nullif(sqrt((stddev_train ** 2 + stddev_test ** 2) / 2), 0)
        AS std_difference
FROM (
    SELECT fleet, unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount',
        'total_amount']) AS column_name
    FROM fleets)
LEFT JOIN measures USING (fleet, column_name) GROUP BY fleet, column_name
"""
