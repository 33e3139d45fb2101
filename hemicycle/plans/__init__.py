"""Named jobs: each takes ``(spark, folder)`` with the landed tables and returns a DataFrame."""
