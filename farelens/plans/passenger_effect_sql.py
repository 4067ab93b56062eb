"""DuckDB SQL queries for the passenger effect reports."""

from farelens.plans.shared_sql import TRIPS, terms, with_p_values

_FITS = f"""
{TRIPS},
cases AS (
    SELECT fleet, is_training, passenger_count AS x, unnest(['distance', 'total']) AS model,
        unnest([trip_distance, total_amount]) AS y, unnest([in_distance, in_total]) AS in_bounds
    FROM fleets LEFT JOIN complete USING (fleet)),
fits AS (
    SELECT fleet, model, count(z) AS n, avg(z) AS my, nullif(regr_slope(z, x), 'NaN') AS b1,
        my - b1 * regr_avgx(z, x) AS b0,
        sqrt(abs(regr_syy(z, x) - b1 * regr_sxy(z, x)) / nullif(n - 2, 0) / regr_sxx(z, x)) AS e1,
        e1 * sqrt(regr_sxx(z, x) / n + regr_avgx(z, x) ** 2) AS e0
    FROM (SELECT *, if(is_training AND in_bounds, y, NULL) AS z FROM cases)
    GROUP BY fleet, model),
errors AS (
    SELECT fleet, model, test_set, count(z) AS n, sqrt(avg((z - b0 - b1 * x) ** 2)) AS rmse,
        sqrt(avg((z - my) ** 2)) AS baseline_rmse
    FROM (
        SELECT *, unnest(['all', 'trimmed']) AS test_set,
            if(unnest([true, in_bounds]) AND NOT is_training, y, NULL) AS z
        FROM cases)
    JOIN fits USING (fleet, model) GROUP BY ALL)
"""

PASSENGER_EFFECT_STUDY = f"""
WITH {_FITS}
SELECT fleet, model, unnest(['intercept', 'slope', 'rmse']) AS item,
    unnest([b0, b1, rmse]) AS value
FROM fits JOIN errors USING (fleet, model) WHERE test_set = 'all'
"""

PASSENGER_EFFECT_COEFFICIENTS = f"""
WITH {_FITS} {with_p_values(terms("fits", "fleet, model", "passenger_count"), 2)}
"""

PASSENGER_EFFECT_ERRORS = f"WITH {_FITS} FROM errors"

HOLDOUT_LINEAR_PREDICTIONS = f"""
WITH {_FITS}
SELECT fleet, record_id, passenger_count, trip_distance,
    d.b0 + d.b1 * passenger_count AS predicted_distance, total_amount,
    t.b0 + t.b1 * passenger_count AS predicted_total
FROM complete JOIN fits AS d USING (fleet) JOIN fits AS t USING (fleet)
WHERE NOT is_training AND d.model = 'distance' AND t.model = 'total'
"""

PASSENGER_EFFECT_WITHIN_ROUTES = f"""
WITH {TRIPS},
centred AS (
    SELECT fleet, passenger_count, total_amount, [pickup_zone_id, dropoff_zone_id] AS route,
        passenger_count - avg(passenger_count) OVER same_route AS x,
        total_amount - avg(total_amount) OVER same_route AS y
    FROM trips
    WHERE passenger_count BETWEEN 1 AND 9 AND total_amount > 0 AND total_amount < 500
        AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    WINDOW same_route AS (PARTITION BY fleet, pickup_zone_id, dropoff_zone_id))
SELECT fleet, count(x) AS n, count(DISTINCT route) AS n_routes,
    nullif(regr_slope(total_amount, passenger_count), 'NaN') AS pooled_slope,
    sum(x * y) / nullif(sum(x * x), 0) AS within_slope,
    sqrt(abs(sum(y * y) - within_slope * sum(x * y)) / nullif(n - n_routes - 1, 0) / sum(x * x))
        AS within_std_error
FROM fleets LEFT JOIN centred USING (fleet) GROUP BY fleet
"""
