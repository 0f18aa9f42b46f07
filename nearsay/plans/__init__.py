"""Predefined queries over a directory of input tables, each callable as ``query(spark, data_dir)``.

Queries that write tables also accept an ``output`` directory, which defaults to a new directory in
the session's scratch space.

Each ``*_sql`` module provides a DuckDB SQL reference implementation of the corresponding Spark module
and is not designed to scale. The tests compare the two.
"""
