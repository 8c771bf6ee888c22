"""Price models on Spark ML: features, splits, estimators, evaluation and tuning."""
