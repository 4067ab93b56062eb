"""DuckDB reference queries for the fleet study results."""

from farelens.plans.passenger_effect_sql import PASSENGER_EFFECT_STUDY
from farelens.plans.payment_classifier_sql import PAYMENT_CLASSIFIER_STUDY

_STUDY_RESULTS = f"(({PASSENGER_EFFECT_STUDY}) UNION ALL ({PAYMENT_CLASSIFIER_STUDY}))"

GREEN_STUDY_RESULTS = (
    f"SELECT model, item, value FROM {_STUDY_RESULTS} WHERE fleet = 'green'"
)

YELLOW_STUDY_RESULTS = f"""
SELECT model, item, value FROM {_STUDY_RESULTS} WHERE fleet = 'yellow' AND item <> 'rmse'
"""
