"""DuckDB SQL queries for the for-hire reports."""

from farelens.plans.shared_sql import RIDES

_LEVELS = """
levels AS (
    SELECT sampled, unnest(['company', 'ride_type']) AS dimension,
        unnest([company, ride_type]) AS level
    FROM rides)
"""

FOR_HIRE_CSV_REPARTITION = "FROM for_hire_rides"

PREVIEW_RIDES = "FROM for_hire_rides ORDER BY record_id LIMIT 6"

FOR_HIRE_LABELS = f"WITH {RIDES} SELECT record_id, company, ride_type FROM rides"

LICENCE_NAMES = f"""
WITH {RIDES} SELECT hvfhs_license_num, company, count(*) AS n FROM rides GROUP BY ALL
"""

RIDE_TYPES = f"""
WITH {RIDES}
SELECT record_id, sr_flag, coalesce(ride_type, 'Non Shared Ride') AS ride_type FROM rides
"""

FOR_HIRE_MIX = f"""
WITH {RIDES}, {_LEVELS}
SELECT dimension, level, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM rides) AS pct
FROM levels GROUP BY dimension, level
"""

FOR_HIRE_MONTHLY_MIX = f"""
WITH {RIDES}
SELECT *, 100 * n / sum(n) OVER (PARTITION BY pickup_month) AS market_pct,
    100 * n_shared / n AS shared_pct
FROM (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, company, count(*) AS n,
        count(*) FILTER (sr_flag = 1) AS n_shared
    FROM rides GROUP BY ALL)
"""

FOR_HIRE_SPLIT = (
    f"WITH {RIDES} SELECT if(sampled, 'sample', 'rest') AS part, record_id FROM rides"
)

FOR_HIRE_SAMPLE = f"""
WITH {RIDES} SELECT * EXCLUDE (company, ride_type, sampled) FROM rides WHERE sampled
"""

SAMPLED_FOR_HIRE_MIX = f"""
WITH {RIDES}, {_LEVELS}
SELECT dimension, level, n AS n_sample, 1000 * n AS estimated_rides, 100 * n / m AS pct,
    100 * sqrt(n / m * (1 - n / m) / m) AS pct_std_error
FROM (
    SELECT dimension, level, count(*) AS n, (SELECT count(*) FROM rides WHERE sampled) AS m
    FROM levels WHERE sampled GROUP BY dimension, level)
"""
