"""Batch jobs and reports. Each reads its tables from a directory, applies operators and returns a DataFrame.

Jobs that write results take an ``output_dir``, which defaults to a new scratch directory. Each plan has a matching
``*_sql`` module that computes the same results in DuckDB SQL, and the tests compare the two.
"""
