"""Job entry points. Each takes a SparkSession and a directory of tables and returns a DataFrame.

The ``*_sql`` modules define equivalent DuckDB SQL queries; the tests compare the two.
"""
