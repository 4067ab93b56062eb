"""DuckDB SQL queries for the payment model reports."""

from farelens.plans.shared_sql import (
    TRIPS,
    area_under_curve,
    known,
    logistic,
    probability,
    terms,
)

_VINTAGE_FITS = f"""
RECURSIVE labelled AS MATERIALIZED (
    SELECT vintage, {known("trip_distance")} AS x1, passenger_count AS x2,
        (payment_type = 2)::INT AS y
    FROM green_train WHERE payment_type IN (1, 2) AND x1 + x2 IS NOT NULL),
{logistic("fits", "labelled", "vintage", features=2)},
scored AS (
    SELECT vintage, id, b0, b0 + b1 * {known("trip_distance")} + b2 * passenger_count AS eta
    FROM green_scoring LEFT JOIN fits USING (vintage))
"""

_FLEET_FITS = f"""
RECURSIVE {TRIPS},
labelled AS MATERIALIZED (
    SELECT fleet, trip_distance AS x1, passenger_count AS x2, (payment_type = 2)::INT AS y
    FROM trips WHERE payment_type IN (1, 2) AND x1 + x2 IS NOT NULL),
{logistic("fits", "labelled", "fleet", features=2)}
"""

PAYMENT_PREDICTIONS = f"""
WITH {_VINTAGE_FITS} SELECT vintage, id, 1 + (eta > 0)::INT AS payment_type FROM scored
"""

PAYMENT_TRAINING_FEATURES = f"""
WITH {_VINTAGE_FITS} SELECT vintage, y::DOUBLE AS label, [x1, x2] AS features FROM labelled
"""

PAYMENT_MODEL_COEFFICIENTS = f"""
WITH {_VINTAGE_FITS} {terms("fits", "vintage", "trip_distance", "passenger_count")}
"""

PAYMENT_MODEL_SUMMARIES = f"""
WITH {_VINTAGE_FITS}
SELECT vintage, n, n_true AS n_cash, deviance, null_deviance, deviance + 6 AS aic,
    deviance IS NOT NULL AS converged
FROM fits
"""

STORED_MODEL_SCORING = f"""
WITH {_VINTAGE_FITS}
SELECT vintage, id,
    CASE WHEN b0 IS NULL THEN 'no_model' WHEN eta IS NULL THEN 'missing_feature' ELSE 'scored' END
        AS status,
    {probability("eta")} AS cash_probability
FROM scored
"""

PAYMENT_VINTAGE_TRANSFER = f"""
WITH {_VINTAGE_FITS},
pairs AS (
    SELECT fit.vintage AS model_vintage, vintage AS data_vintage, y,
        fit.b0 + fit.b1 * x1 + fit.b2 * x2 AS eta
    FROM (SELECT *, unnest((SELECT list(fits) FROM fits)) AS fit FROM labelled)),
{area_under_curve("areas", "pairs", "model_vintage, data_vintage")}
SELECT model_vintage, data_vintage, count(*) AS n, avg(((eta > 0) = (y = 1))::INT) AS accuracy,
    avg(greatest(eta, 0) - y * eta + ln(1 + exp(-abs(eta)))) AS log_loss, auc
FROM pairs LEFT JOIN areas USING (model_vintage, data_vintage) GROUP BY ALL
"""

FLEET_PAYMENT_MODELS = f"""
WITH {_FLEET_FITS}
SELECT fleet, n, b0 AS intercept, b1 AS distance_slope, b2 AS passenger_slope, deviance FROM fits
"""

MISSING_PAYMENT_ESTIMATES = f"""
WITH {_FLEET_FITS},
distances AS MATERIALIZED (
    SELECT fleet, trip_distance AS x1, (payment_type = 2)::INT AS y
    FROM trips WHERE payment_type IN (1, 2) AND x1 IS NOT NULL),
{logistic("plain", "distances", "fleet", features=1)}
SELECT fleet, record_id, {probability("eta")} AS probability, 1 + (eta > 0)::INT AS prediction,
    CASE WHEN rich IS NOT NULL THEN 'trip_distance + passenger_count'
        WHEN eta IS NOT NULL THEN 'trip_distance' END AS model
FROM (
    SELECT fleet, record_id, fits.b0 + fits.b1 * trip_distance + fits.b2 * passenger_count AS rich,
        coalesce(rich, plain.b0 + plain.b1 * trip_distance) AS eta
    FROM trips LEFT JOIN fits USING (fleet) LEFT JOIN plain USING (fleet)
    WHERE payment_type IS NULL)
"""
