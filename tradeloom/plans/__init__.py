"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

A plan applies operators and jobs to the tables of a :class:`~tradeloom.sources.data_folder.DataFolder`.
Plans treat that directory as read-only and write only to a new scratch directory. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
