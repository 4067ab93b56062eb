"""DuckDB SQL equivalents of the per-vintage yellow taxi tip reports."""

from farelens.plans.shared_sql import (
    VINTAGES,
    known,
    least_squares,
    logistic,
    probability,
    terms,
    with_p_values,
)

TIP_FITS = f"""
RECURSIVE {VINTAGES},
cards AS (
    SELECT vintage, coalesce(day(pickup_datetime) % 5, 0) AS fold, trip_distance AS x1,
        passenger_count::DOUBLE AS x2, tip_amount AS y
    FROM vintages WHERE used AND fleet = 'yellow' AND x1 + x2 + y IS NOT NULL),
{least_squares("fits", "cards", "vintage")},
predictions AS (
    SELECT vintage, id, pickup_datetime, {known("trip_distance")} AS x1, passenger_count AS x2,
        b0 + b1 * x1 + b2 * x2 AS tip_amount
    FROM yellow_scoring LEFT JOIN fits USING (vintage))
"""

TIP_PREDICTIONS = f"WITH {TIP_FITS} SELECT vintage, id, tip_amount FROM predictions"

TIP_TRAINING_FEATURES = f"""
WITH {TIP_FITS} SELECT vintage, y AS label, [x1, x2] AS features FROM cards
"""

TIP_MODEL_COEFFICIENTS = f"""
WITH {TIP_FITS} {with_p_values(terms("fits", "vintage", "trip_distance", "passenger_count"), 3)}
"""

EXPECTED_TIP_PREDICTIONS = f"""
WITH {TIP_FITS},
paid AS MATERIALIZED (
    SELECT vintage, trip_distance AS x1, passenger_count AS x2, used::INT AS y
    FROM vintages WHERE fleet = 'yellow' AND x1 + x2 + y IS NOT NULL),
{logistic("card_fits", "paid", "vintage", features=2)}
SELECT vintage, id, {probability("b0 + b1 * x1 + b2 * x2")} AS card_probability,
    tip_amount AS card_tip, card_probability * card_tip AS expected_tip
FROM predictions LEFT JOIN card_fits USING (vintage)
"""

TIP_CROSS_VALIDATION = f"""
WITH {TIP_FITS},
others AS (FROM (SELECT *, unnest(range(5)) AS held_out FROM cards) WHERE held_out <> fold),
{least_squares("fold_fits", "others", "vintage, held_out")},
errors AS (
    SELECT c.vintage, unnest(['mean', 'passengers', 'distance', 'both']) AS formula,
        unnest(range(4)) AS place,
        y - unnest([my, my + s2y / nullif(s22, 0) * (x2 - m2),
            my + s1y / nullif(s11, 0) * (x1 - m1), b0 + b1 * x1 + b2 * x2]) AS miss
    FROM cards AS c LEFT JOIN fold_fits AS f ON c.vintage = f.vintage AND fold = held_out)
SELECT vintage, formula, n, cv_rmse, cv_rmse IS NOT NULL
    AND row_number() OVER (PARTITION BY vintage ORDER BY cv_rmse NULLS LAST, place) = 1 AS is_best
FROM (
    SELECT vintage, formula, place, count(*) AS n,
        if(count(miss) = count(*), sqrt(avg(miss * miss)), NULL) AS cv_rmse
    FROM errors GROUP BY ALL)
"""

TIP_VINTAGE_TRANSFER = f"""
WITH {TIP_FITS}
SELECT model_vintage, data_vintage, count(*) AS n, sqrt(avg((y - guess) ** 2)) AS rmse,
    avg(abs(y - guess)) AS mae, avg(guess) AS mean_prediction, avg(y) AS mean_tip
FROM (
    SELECT fit.vintage AS model_vintage, vintage AS data_vintage, y,
        fit.b0 + fit.b1 * x1 + fit.b2 * x2 AS guess
    FROM (SELECT *, unnest((SELECT list(fits) FROM fits)) AS fit FROM cards))
GROUP BY ALL
"""

TIP_TRIM_SENSITIVITY = f"""
WITH {TIP_FITS},
cases AS (
    SELECT *, unnest(['none', 'distance', 'plot']) AS preset,
        unnest([true, x1 > 0 AND x1 < 100 AND x2 BETWEEN 1 AND 99,
            x1 > 0 AND x1 < 100 AND x2 BETWEEN 1 AND 9]) AS kept
    FROM cards),
{least_squares("trimmed_fits", "(FROM cases WHERE kept)", "vintage, preset")}
SELECT vintage, preset, coalesce(n, 0) AS n, b0 AS intercept, b1 AS distance_slope,
    b2 AS passenger_slope, 1 - mse / nullif(syy, 0) AS r_squared
FROM (SELECT DISTINCT vintage, preset FROM cases) LEFT JOIN trimmed_fits USING (vintage, preset)
"""
