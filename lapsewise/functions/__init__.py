"""Column builders and per-key helpers built from Spark's own functions."""
