"""End-to-end jobs over the raw tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""
