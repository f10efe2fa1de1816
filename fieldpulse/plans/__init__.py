"""End-user jobs.  Each takes ``(spark, data_dir, **params)`` where
``data_dir`` holds the stored tables, and returns a DataFrame."""
