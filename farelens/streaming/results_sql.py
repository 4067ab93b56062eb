"""DuckDB reference queries for the expected streaming output once all input is processed."""

from farelens.plans.payment_classifier_sql import HOLDOUT_PAYMENT_PROBABILITIES
from farelens.plans.raw_files_sql import CSV_TRIP_LOAD
from farelens.plans.shared_sql import RIDES, TRIPS
from farelens.plans.tip_models_sql import TIP_FITS

INGEST_REPORT = f"""
SELECT fleet, vintage, file_role, count(DISTINCT file_name) AS n_files, count(*) AS n_records,
    count(passenger_count + trip_distance) AS n_complete, sum(trip_distance) AS total_distance
FROM ({CSV_TRIP_LOAD}) GROUP BY ALL
"""

SCORED_TIPS = (
    f"WITH {TIP_FITS} SELECT vintage, id, pickup_datetime, tip_amount FROM predictions"
)

HOURLY_MIX = f"""
WITH {RIDES}
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, company, count(*) AS n,
    count(*) FILTER (sr_flag = 1) AS n_shared,
    count(*) FILTER (received_at > pickup_datetime + INTERVAL 24 HOUR) AS n_late
FROM rides WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

DAILY_DESCRIPTION = f"""
WITH {TRIPS}
SELECT fleet, received_at::DATE AS received_day, column_name, count(value) AS n,
    count(*) - count(value) AS n_missing, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM measures GROUP BY ALL
"""

CURRENT_TIP_MODELS = f"""
WITH {TIP_FITS}
SELECT vintage, n, b0 AS intercept, b1 AS distance_slope, b2 AS passenger_slope, sqrt(mse) AS rmse
FROM fits
"""

DAILY_ACCURACY = f"""
WITH {TRIPS}
SELECT fleet, pickup_datetime::DATE AS pickup_day, count(*) AS n,
    count(*) FILTER (prediction = 2) AS n_predicted_cash,
    count(*) FILTER (prediction = payment_type) AS n_correct, n_correct / n AS accuracy
FROM trips JOIN ({HOLDOUT_PAYMENT_PROBABILITIES}) USING (fleet, record_id, payment_type)
WHERE prediction IS NOT NULL GROUP BY fleet, pickup_day
"""
