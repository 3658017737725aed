"""Models that are trained on Spark, persisted, and scored from their saved artifacts."""
