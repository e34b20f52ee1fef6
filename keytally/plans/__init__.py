"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of standard tables.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
The tests compare each query's output with the result of its reference SQL.
"""
