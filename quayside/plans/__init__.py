"""Jobs that apply the generic operators to passenger datasets.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. The ``.sql``
files next to each ``jobs.py`` are independent DuckDB reference implementations used by the tests.
"""
