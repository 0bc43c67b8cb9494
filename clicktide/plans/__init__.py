"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described in :mod:`clicktide.sources.tables`. A query that needs an archive, a
topic or a serving table creates a new one for the run, so it never modifies existing data.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
