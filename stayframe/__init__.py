"""stayframe: Spark-native feature engineering and model diagnostics for clinical event data.

The package turns raw hospital-stay, patient, culture-result and outpatient
measurement records into a stay-level feature table, profiles and validates it,
and fits interpretable models on it: least squares with patient-clustered
errors and grouped cross-validation, and penalised logistic regression on
numeric columns, TF-IDF text or both.

Every operator takes and returns Spark DataFrames; row data stays on the
executors and only small aggregates (moments, counts, coefficients) reach the
Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
