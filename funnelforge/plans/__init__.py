"""Domain pipelines composed from the operators: marketing, funnel, subscriptions,
assessments, lead history and data quality. Functions named ``*_job`` take a
SparkSession and the folder holding the raw source tables."""
