"""Batch jobs.

Each job takes a SparkSession and ``data_dir``, the input table directory, and returns a DataFrame.
Jobs that write tables also take ``output_dir``; without it they write to scratch space.

Each module has a ``<module>_sql`` counterpart with reference implementations in plain DuckDB SQL.
These queries are not designed to scale; the tests compare the jobs' output against them.
"""
