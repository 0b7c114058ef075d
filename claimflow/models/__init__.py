"""Statistical models for imputing missing values and detecting anomalies."""
