"""strata: analytics jobs for panels, time series, text and models on Apache Spark.

Every operator is a function from DataFrames to a DataFrame (or a small fitted
model) built from Spark SQL, window and aggregate expressions, so Catalyst can
push filters into the scans, prune columns and plan the shuffles.  The
``plans`` package assembles the operators into end-to-end jobs over the raw
tables; each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
