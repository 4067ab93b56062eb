"""DuckDB SQL queries for the fleet tip reports."""

from farelens.plans.shared_sql import TRIPS, least_squares, terms, with_p_values

_FITS = f"""
{TRIPS},
cards AS (
    SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month, trip_distance AS x1,
        passenger_count::DOUBLE AS x2, tip_amount AS y
    FROM trips WHERE payment_type = 1 AND x1 + x2 + y IS NOT NULL),
{least_squares("fits", "cards", "fleet")}
"""

FLEET_TIP_MODELS = f"""
WITH {_FITS}
SELECT fleet, n, b0 AS intercept, b1 AS distance_slope, b2 AS passenger_slope, sqrt(mse) AS rmse,
    1 - mse / nullif(syy, 0) AS r_squared
FROM fits
"""

FLEET_TIP_COEFFICIENTS = f"""
WITH {_FITS} {with_p_values(terms("fits", "fleet", "trip_distance", "passenger_count"), 3)}
"""

CASH_TIP_ESTIMATES = f"""
WITH {_FITS}
SELECT fleet, record_id, b0 + b1 * trip_distance + b2 * passenger_count AS estimated_tip
FROM trips LEFT JOIN fits USING (fleet) WHERE payment_type = 2
"""

FLEET_TIP_ERRORS = f"""
WITH {_FITS}, {least_squares("split_fits", "(FROM cards WHERE is_training)", "fleet")}
SELECT fleet, count(*) AS n, sqrt(avg((y - b0 - b1 * x1 - b2 * x2) ** 2)) AS rmse,
    avg(abs(y - b0 - b1 * x1 - b2 * x2)) AS mae
FROM cards LEFT JOIN split_fits USING (fleet) WHERE NOT is_training GROUP BY fleet
"""

ZONE_TIP_MODELS = f"""
WITH {_FITS}, {least_squares("zone_fits", "cards", "fleet, pickup_zone_id")}
SELECT fleet, pickup_zone_id, n, if(n >= 30, b0, NULL) AS intercept,
    if(n >= 30, b1, NULL) AS distance_slope, if(n >= 30, b2, NULL) AS passenger_slope,
    if(n >= 30, sqrt(mse), NULL) AS rmse
FROM zone_fits WHERE pickup_zone_id IS NOT NULL
"""

TIP_MONTHLY_BACKTEST = f"""
WITH {_FITS},
history AS (
    SELECT m.fleet, m.pickup_month, x1, x2, y
    FROM (SELECT DISTINCT fleet, pickup_month FROM cards) AS m JOIN cards AS c
        ON c.fleet = m.fleet AND pickup_datetime < m.pickup_month AND received_at < m.pickup_month),
{least_squares("month_fits", "history", "fleet, pickup_month")}
SELECT fleet, pickup_month, coalesce(n, 0) AS n_train, count(*) AS n_test,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (
    SELECT *, if(n >= 30, y - b0 - b1 * x1 - b2 * x2, NULL) AS miss
    FROM cards LEFT JOIN month_fits USING (fleet, pickup_month) WHERE pickup_month IS NOT NULL)
GROUP BY ALL
"""

TIP_INFLUENTIAL_TRIPS = f"""
WITH {_FITS},
measured AS (
    SELECT fleet, record_id, y - b0 - b1 * x1 - b2 * x2 AS residual, x1 - m1 AS u, x2 - m2 AS v,
        (1 + (u * u * s22 - 2 * u * v * s12 + v * v * s11) / det) / n AS leverage,
        residual ** 2 * leverage / (3 * mse * n / (n - 3) * (1 - leverage) ** 2) AS cooks_distance
    FROM cards JOIN fits USING (fleet) WHERE leverage < 1 - 1e-11 AND mse > 1e-14 * syy)
SELECT fleet, record_id,
    row_number() OVER (PARTITION BY fleet ORDER BY cooks_distance DESC, record_id)::INT AS position,
    residual, leverage, cooks_distance
FROM measured QUALIFY position <= 100
"""
