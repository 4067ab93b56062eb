"""Shared SQL fragments for the DuckDB reference queries that tests compare the reports against.

Each ``*_sql`` module reimplements its corresponding Spark module in plain SQL, over views named
after the input tables. The queries use textbook formulas and share no code with the Spark jobs.
Most fragments are one or more CTEs for a ``WITH`` clause.
"""


def known(expr: str) -> str:
    """Build a SQL expression that replaces NaN with null.

    The check casts to text because DuckDB may evaluate ``isnan`` from Parquet min/max statistics,
    which exclude NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def _replace_nan_with_null(*columns: str) -> str:
    return f"* REPLACE ({', '.join(f'{known(name)} AS {name}' for name in columns)})"


TRIPS = f"""
trips AS (
    SELECT {_replace_nan_with_null("trip_distance", "fare_amount", "tip_amount", "total_amount")},
        ('0x' || md5('1111:' || record_id)[:8])::BIGINT / 4294967296 < 0.1 AS is_training
    FROM (SELECT 'yellow' AS fleet, * FROM yellow_trips
          UNION ALL BY NAME SELECT 'green' AS fleet, * FROM green_trips)),
fleets AS (SELECT unnest(['yellow', 'green']) AS fleet),
complete AS (
    SELECT *,
        passenger_count BETWEEN 1 AND 9 AND trip_distance > 0 AND trip_distance < 100 AS in_plot,
        passenger_count BETWEEN 1 AND 99 AND trip_distance > 0 AND trip_distance < 100
            AS in_distance,
        passenger_count BETWEEN 1 AND 9 AND total_amount > 0 AND total_amount < 500 AS in_total
    FROM trips
    WHERE passenger_count + trip_distance + fare_amount + tip_amount + total_amount + payment_type
        IS NOT NULL),
measures AS (
    FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name
        IN (passenger_count, trip_distance, fare_amount, tip_amount, total_amount)))
"""

VINTAGES = f"""
vintages AS (
    SELECT {_replace_nan_with_null("trip_distance", "tip_amount", "total_amount")}
    FROM (
        SELECT 'yellow' AS fleet, 'train' AS file_role, *, tip_amt AS tip_amount,
            total_amt AS total_amount, payment_type = 'CREDIT' AS used FROM yellow_train_2009
        UNION ALL BY NAME SELECT 'yellow' AS fleet, 'train' AS file_role, *,
            payment_type = 'CRD' AS used FROM yellow_train_2011
        UNION ALL BY NAME SELECT 'yellow' AS fleet, 'train' AS file_role, *,
            payment_type = 1 AS used FROM yellow_train_recent
        UNION ALL BY NAME SELECT 'green' AS fleet, 'train' AS file_role, *,
            payment_type IN (1, 2) AS used FROM green_train
        UNION ALL BY NAME SELECT 'yellow' AS fleet, 'score' AS file_role, * FROM yellow_scoring
        UNION ALL BY NAME SELECT 'green' AS fleet, 'score' AS file_role, * FROM green_scoring))
"""

RIDES = """
rides AS (
    SELECT *,
        CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE hvfhs_license_num END
            AS company,
        CASE WHEN sr_flag = 1 THEN 'Shared Ride' WHEN sr_flag <> 1 THEN 'Non Shared Ride' END
            AS ride_type,
        ('0x' || md5('1:' || record_id)[:8])::BIGINT / 4294967296 >= 0.999 AS sampled
    FROM for_hire_rides)
"""

# SELECT list of summary statistics for a column named ``value``.
SUMMARY = """
    count(value) AS n, count(*) - count(value) AS n_missing, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, avg(value) AS mean,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
"""


def least_squares(cte_name: str, table: str, keys: str) -> str:
    """Build a CTE that fits an OLS regression of ``y`` on ``x1`` and ``x2`` by Cramer's rule.

    Outputs the coefficients ``b0``, ``b1`` and ``b2`` and their standard errors.
    """
    return f"""
{cte_name} AS (
    SELECT *,
        CASE WHEN s11 * s22 - s12 * s12 > 1e-11 * s11 * s22 THEN s11 * s22 - s12 * s12 END AS det,
        (s22 * s1y - s12 * s2y) / det AS b1, (s11 * s2y - s12 * s1y) / det AS b2,
        my - b1 * m1 - b2 * m2 AS b0, abs(syy - b1 * s1y - b2 * s2y) AS mse,
        sqrt(mse / nullif(n - 3, 0)) AS noise,
        noise * sqrt(1 + (m1 * m1 * s22 - 2 * m1 * m2 * s12 + m2 * m2 * s11) / det) AS e0,
        noise * sqrt(s22 / det) AS e1, noise * sqrt(s11 / det) AS e2
    FROM (
        SELECT {keys}, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
            var_pop(x1) AS s11, var_pop(x2) AS s22, var_pop(y) AS syy, covar_pop(x1, x2) AS s12,
            covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y
        FROM {table} GROUP BY ALL))
"""


def logistic(cte_name: str, table: str, keys: str, features: int) -> str:
    """Build CTEs that fit a logistic regression of 0/1 ``y`` on ``x1`` and optionally ``x2``.

    Runs 40 Newton iterations and requires ``WITH RECURSIVE``. Outputs ``b0``, ``b1``, ``b2``, their
    standard errors and the ``deviance``, all null for groups that don't converge. Early iterations
    use half the step size to avoid overshooting.
    """
    x2, hessian_padding = ("x2", 0) if features == 2 else ("0", 1)
    return f"""
{cte_name}_steps({keys}, k, b0, b1, b2, e0, e1, e2, deviance, moved) AS (
    SELECT DISTINCT {keys}, 0, {", ".join(["0::DOUBLE"] * 8)} FROM {table}
    UNION ALL
    SELECT {keys}, k + 1, b0 + pace * d0, b1 + pace * d1, b2 + pace * d2, sqrt(abs(c00 / det)),
        sqrt(abs(c11 / det)), sqrt(abs(c22 / det)), deviance, abs(d0) + abs(d1) + abs(d2)
    FROM (
        SELECT *, if(k < 15, 0.5, 1) AS pace,
            h11 * h22 - h12 * h12 AS c00, h02 * h12 - h01 * h22 AS c01,
            h01 * h12 - h02 * h11 AS c02, h00 * h22 - h02 * h02 AS c11,
            h01 * h02 - h00 * h12 AS c12, h00 * h11 - h01 * h01 AS c22,
            h00 * c00 + h01 * c01 + h02 * c02 AS det,
            (c00 * g0 + c01 * g1 + c02 * g2) / det AS d0,
            (c01 * g0 + c11 * g1 + c12 * g2) / det AS d1,
            (c02 * g0 + c12 * g1 + c22 * g2) / det AS d2
        FROM (
            SELECT {keys}, k, b0, b1, b2, sum(r) AS g0, sum(r * x1) AS g1, sum(r * z) AS g2,
                sum(w) AS h00, sum(w * x1) AS h01, sum(w * z) AS h02, sum(w * x1 * x1) AS h11,
                sum(w * x1 * z) AS h12, sum(w * z * z) + {hessian_padding} AS h22,
                2 * sum(greatest(eta, 0) - y * eta + ln(1 + exp(-abs(eta)))) AS deviance
            FROM (
                SELECT *, {x2} AS z, b0 + b1 * x1 + b2 * z AS eta, 1 / (1 + exp(-eta)) AS p,
                    1 / (1 + exp(eta)) AS q, if(y = 1, q, -p) AS r, p * q AS w
                FROM {cte_name}_steps JOIN {table} USING ({keys}) WHERE k < 40)
            GROUP BY ALL))
    WHERE det > 1e-13 * h00 * h11 * h22),
{cte_name} AS (
    SELECT *, -2 * (n_true * ln(nullif(n_true, 0) / n)
        + (n - n_true) * ln(nullif(n - n_true, 0) / n)) AS null_deviance
    FROM (SELECT {keys}, count(*) AS n, sum(y)::BIGINT AS n_true FROM {table} GROUP BY ALL)
    LEFT JOIN (FROM {cte_name}_steps WHERE k = 40 AND moved < 1e-8) USING ({keys}))
"""


def terms(models_cte: str, keys: str, *features: str) -> str:
    """Select a coefficient table from the result of ``least_squares`` or ``logistic``."""
    return " UNION ALL ".join(
        f"SELECT {keys}, '{term}' AS term, n, b{i} AS estimate, e{i} AS std_error,"
        f" b{i} / nullif(e{i}, 0) AS statistic FROM {models_cte}"
        for i, term in enumerate(("intercept", *features))
    )


def with_p_values(coefficients_query: str, num_params: int) -> str:
    """Add p-values to a coefficient table, integrating Student's t density by Simpson's rule."""
    return f"""
SELECT * EXCLUDE (v, start, step, p), if(p < 1e-9, 0, p) AS p_value
FROM (
    SELECT *, 2 * exp(lgamma((v + 1) / 2) - lgamma(v / 2)) / sqrt(pi()) * step / 3 * list_sum([
        pow(abs(cos(start + i * step)), v - 1) * if(i IN (0, 200000), 1, 2 + 2 * (i % 2))
        FOR i IN range(200001)]) AS p
    FROM (
        SELECT *, greatest(n - {num_params}, 1) AS v, atan(abs(statistic) / sqrt(v)) AS start,
            (pi() / 2 - start) / 200000 AS step
        FROM ({coefficients_query})))
"""


def area_under_curve(cte_name: str, table: str, keys: str) -> str:
    """Build a CTE for the ROC ``auc`` of score ``eta`` on 0/1 ``y``, via the positives' rank sum."""
    return f"""
{cte_name} AS (
    SELECT {keys},
        (sum(y * place) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY eta)
            + (count(*) OVER (PARTITION BY {keys}, eta) - 1) / 2 AS place
        FROM {table} WHERE y IS NOT NULL AND eta IS NOT NULL)
    GROUP BY ALL)
"""


def probability(log_odds: str) -> str:
    """Convert log-odds to a probability, rounding values below 1e-12 to zero as the reports do."""
    return f"if(1 / (1 + exp(-({log_odds}))) < 1e-12, 0, 1 / (1 + exp(-({log_odds}))))"
