"""Trip duration models: features, training, tuning, scoring and monitoring."""
