"""Named jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame."""
