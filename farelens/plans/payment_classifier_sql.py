"""DuckDB SQL queries for the payment classifier reports."""

from farelens.plans.shared_sql import (
    TRIPS,
    area_under_curve,
    logistic,
    probability,
    terms,
)

_FITS = f"""
RECURSIVE {TRIPS},
labelled AS (
    SELECT *, total_amount AS x1, if(payment_type IN (1, 2), payment_type - 1, NULL) AS y
    FROM complete),
training AS MATERIALIZED (SELECT fleet, x1, y FROM labelled WHERE is_training AND y IS NOT NULL),
{logistic("fits", "training", "fleet", features=1)},
tests AS (
    SELECT fleet, record_id, payment_type, total_amount, y, b0 + b1 * x1 AS eta,
        {probability("eta")} AS probability, 1 + (eta > 0)::INT AS prediction
    FROM labelled LEFT JOIN fits USING (fleet) WHERE NOT is_training),
{area_under_curve("areas", "tests", "fleet")},
classes AS (
    SELECT *, if(payment_type = 1, n_as_1, if(payment_type = 2, n_as_2, 0)) AS c,
        if(payment_type = 1, sum(n_as_1) OVER same_fleet,
            if(payment_type = 2, sum(n_as_2) OVER same_fleet, 0)) AS m,
        if(m = 0, 0, c / m) AS class_precision, c / n AS class_recall, 2 * c / (n + m) AS class_f1
    FROM (
        SELECT fleet, payment_type, count(*) AS n, count(*) FILTER (prediction = 1) AS n_as_1,
            count(*) FILTER (prediction = 2) AS n_as_2
        FROM tests WHERE prediction IS NOT NULL GROUP BY ALL)
    WINDOW same_fleet AS (PARTITION BY fleet)),
metrics AS (
    SELECT fleet, sum(c) / sum(n) AS accuracy, sum(n * class_f1) / sum(n) AS f1,
        sum(n * class_precision) / sum(n) AS weighted_precision,
        sum(n * class_recall) / sum(n) AS weighted_recall
    FROM fleets LEFT JOIN classes USING (fleet) GROUP BY fleet)
"""

PAYMENT_CLASSIFIER_STUDY = f"""
WITH {_FITS}
SELECT fleet, 'payment' AS model,
    unnest(['intercept', 'slope', 'auc', 'accuracy', 'f1', 'weighted_precision',
        'weighted_recall']) AS item,
    unnest([b0, b1, auc, accuracy, f1, weighted_precision, weighted_recall]) AS value
FROM metrics LEFT JOIN fits USING (fleet) LEFT JOIN areas USING (fleet)
"""

PAYMENT_CLASSIFIER_SUMMARY = f"""
WITH {_FITS}
SELECT fleet, coalesce(n, 0) AS n, coalesce(n_true, 0) AS n_cash, deviance, null_deviance,
    deviance + 4 AS aic, deviance IS NOT NULL AS converged
FROM fleets LEFT JOIN fits USING (fleet)
"""

PAYMENT_CLASSIFIER_COEFFICIENTS = (
    f"WITH {_FITS} {terms('fits', 'fleet', 'total_amount')}"
)

PAYMENT_AUC = f"WITH {_FITS} FROM fleets LEFT JOIN areas USING (fleet)"

PAYMENT_ACCURACY = f"WITH {_FITS} SELECT fleet, accuracy FROM metrics"

PAYMENT_F1 = f"WITH {_FITS} SELECT fleet, f1 FROM metrics"

PAYMENT_PRECISION = f"WITH {_FITS} SELECT fleet, weighted_precision FROM metrics"

PAYMENT_RECALL = f"WITH {_FITS} SELECT fleet, weighted_recall FROM metrics"

HOLDOUT_PAYMENT_PROBABILITIES = f"""
WITH {_FITS} SELECT fleet, record_id, payment_type, probability, prediction FROM tests
"""

PAYMENT_CLASS_REPORT = f"WITH {_FITS} SELECT * EXCLUDE (c, m) FROM classes"

PAYMENT_ROC_CURVE = f"""
WITH {_FITS}
SELECT DISTINCT fleet, total_amount, probability AS threshold,
    (sum(y) OVER higher)::BIGINT AS true_positives,
    (sum(1 - y) OVER higher)::BIGINT AS false_positives,
    true_positives / nullif(sum(y) OVER whole, 0) AS tpr,
    false_positives / nullif(sum(1 - y) OVER whole, 0) AS fpr
FROM tests WHERE y IS NOT NULL AND eta IS NOT NULL
WINDOW whole AS (PARTITION BY fleet), higher AS (PARTITION BY fleet ORDER BY eta DESC)
"""

PAYMENT_CALIBRATION = f"""
WITH {_FITS}
SELECT fleet, least(floor(10 * probability), 9)::INT AS band, count(*) AS n,
    avg(probability) AS mean_probability, avg(y) AS cash_share
FROM tests WHERE y IS NOT NULL AND eta IS NOT NULL GROUP BY ALL
"""

ZONE_PAYMENT_MODELS = f"""
WITH RECURSIVE {TRIPS},
labelled AS MATERIALIZED (
    SELECT fleet, pickup_zone_id, total_amount AS x1, payment_type - 1 AS y FROM trips
    WHERE payment_type IN (1, 2) AND total_amount IS NOT NULL AND pickup_zone_id IS NOT NULL),
{logistic("fits", "labelled", "fleet, pickup_zone_id", features=1)},
zones AS (
    SELECT fleet, pickup_zone_id,
        CASE WHEN count(*) < 30 THEN 'too_few'
            WHEN max(x1) FILTER (y = 0) > min(x1) FILTER (y = 1)
                AND max(x1) FILTER (y = 1) > min(x1) FILTER (y = 0) THEN 'fitted'
            ELSE 'no_fit' END AS status
    FROM labelled GROUP BY fleet, pickup_zone_id)
SELECT fleet, pickup_zone_id, n, n_true AS n_cash, status,
    if(status = 'fitted', b0, NULL) AS intercept, if(status = 'fitted', b1, NULL) AS slope,
    if(status = 'fitted', deviance, NULL) AS deviance
FROM zones JOIN fits USING (fleet, pickup_zone_id)
"""
