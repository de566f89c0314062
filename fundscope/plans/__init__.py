"""Whole jobs over an input folder: each function takes ``(spark, base_dir)`` and returns a DataFrame."""
