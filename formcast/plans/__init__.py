"""End-to-end jobs, grouped by domain. Each takes a SparkSession and a data directory and returns a DataFrame.

A `.sql` file next to a job defines the same result in plain DuckDB SQL; the tests compare the two.
"""
