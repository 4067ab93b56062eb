"""DuckDB SQL equivalents of the current tip predictions."""

from farelens.plans.tip_models_sql import TIP_FITS

DEDUPLICATED_PREDICTIONS = f"""
WITH {TIP_FITS}
SELECT vintage, id, pickup_datetime, tip_amount FROM predictions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vintage, id
    ORDER BY pickup_datetime DESC NULLS LAST, x1 DESC NULLS LAST, x2 DESC NULLS LAST) = 1
"""

CURRENT_TIP_PER_ROW = f"""
SELECT vintage, id, tip_amount
FROM yellow_scoring LEFT JOIN ({DEDUPLICATED_PREDICTIONS}) USING (vintage, id)
"""
