"""Column expressions: time buckets, JSON extraction, safe rates and rule classifiers."""
