"""Predefined jobs. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Jobs never modify their input dataset. Output is written to ``location`` if the job accepts one and
it is set, and otherwise to a new directory in the workspace. The ``*_sql`` modules compute the same
results in DuckDB SQL and serve as reference implementations for the tests.
"""
