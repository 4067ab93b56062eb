"""DuckDB SQL equivalents of the vintage reports."""

from farelens.plans.shared_sql import SUMMARY, VINTAGES, known

HARMONIZE_VINTAGES = rf"""
WITH {VINTAGES}
SELECT fleet, vintage, file_role, id, passenger_count, trip_distance, tip_amount,
    payment_type AS payment_raw,
    CASE WHEN vintage = 2009 THEN if(payment_raw = 'CREDIT', 1, NULL)
        WHEN vintage = 2011 THEN if(payment_raw = 'CRD', 1, NULL)
        WHEN trim(payment_raw, ' ') SIMILAR TO '-?[0-9]+(\.0+)?' THEN try_cast(payment_raw AS INT)
        END AS payment_type
FROM vintages
"""

YELLOW_CARD_TRIPS = f"""
WITH {VINTAGES}
SELECT vintage, payment_type AS payment_raw, trip_distance, passenger_count, tip_amount
FROM vintages WHERE used AND fleet = 'yellow'
"""

GREEN_CARD_OR_CASH_TRIPS = f"""
SELECT vintage, payment_type, {known("trip_distance")} AS trip_distance, passenger_count
FROM green_train WHERE payment_type IN (1, 2)
"""

SCORING_TRIPS = """
SELECT 'yellow' AS fleet, vintage, id, pickup_datetime, trip_distance, passenger_count
FROM yellow_scoring
UNION ALL
SELECT 'green', vintage, id, pickup_datetime, trip_distance, passenger_count FROM green_scoring
"""

VINTAGE_NUMERIC_SUMMARY = f"""
WITH {VINTAGES}
SELECT fleet, vintage, file_role, column_name, {SUMMARY}
FROM (
    SELECT *, unnest(['passenger_count', 'trip_distance', 'tip_amount']) AS column_name,
        unnest([passenger_count, trip_distance, tip_amount]) AS value
    FROM vintages)
WHERE file_role = 'train' OR column_name <> 'tip_amount' GROUP BY ALL
"""

PAYMENT_CODE_COUNTS = f"""
WITH {VINTAGES}
SELECT fleet, vintage, payment_type AS payment_raw, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY fleet, vintage) AS pct,
    avg(tip_amount) AS mean_tip, coalesce(used, false) AS used_for_training
FROM vintages WHERE file_role = 'train' GROUP BY fleet, vintage, payment_type, used
"""

VINTAGE_CORRELATIONS = f"""
WITH {VINTAGES},
listed AS (
    SELECT fleet, vintage, ['passenger_count', 'trip_distance', 'total_amount'] AS names,
        [passenger_count, trip_distance, total_amount] AS numbers
    FROM vintages WHERE passenger_count + trip_distance + total_amount IS NOT NULL)
SELECT fleet, vintage, column_a, column_b, count(*) AS n, nullif(corr(a, b), 'NaN') AS correlation
FROM (
    SELECT *, unnest(names) AS column_b, unnest(numbers) AS b
    FROM (SELECT *, unnest(names) AS column_a, unnest(numbers) AS a FROM listed))
GROUP BY ALL
"""

TRAIN_SCORING_DRIFT = f"""
WITH {VINTAGES},
sides AS (
    SELECT *, if(file_role = 'train', value, NULL) AS train,
        if(file_role = 'score', value, NULL) AS score
    FROM (
        SELECT fleet, vintage, file_role, unnest(['trip_distance', 'passenger_count']) AS feature,
            unnest([trip_distance, passenger_count]) AS value
        FROM vintages)),
gaps AS (
    SELECT *, count(train) OVER below / nullif(count(train) OVER whole, 0)
        - count(score) OVER below / nullif(count(score) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY fleet, vintage, feature),
        below AS (PARTITION BY fleet, vintage, feature ORDER BY value))
SELECT fleet, vintage, feature, count(train) AS n_train, count(score) AS n_score,
    avg(train) AS mean_train, avg(score) AS mean_score, max(abs(gap)) AS max_gap
FROM gaps GROUP BY ALL
"""

SCORING_ID_AUDIT = f"""
SELECT fleet, vintage, count(*) AS n_rows, count(*) - count(id) AS n_null_id,
    count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (copies > 1) AS n_repeated,
    count(DISTINCT id) FILTER (versions > 1) AS n_conflicting,
    count(DISTINCT id) FILTER (years > 1) AS n_in_other_vintage
FROM (
    SELECT *, count(*) OVER same AS copies,
        count(DISTINCT (passenger_count, trip_distance)) OVER same AS versions,
        count(DISTINCT vintage) OVER (PARTITION BY fleet, id) AS years
    FROM ({SCORING_TRIPS}) WINDOW same AS (PARTITION BY fleet, vintage, id))
GROUP BY ALL
"""
