"""Ready-made queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that need a run date use the latest run date in the response logs unless one
is passed.  Queries with a SQL statement of what they return keep it beside
their code as a module constant named ``<QUERY>_SQL``, written for DuckDB over
the same tables registered as views under their names.
"""
