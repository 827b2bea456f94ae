"""The named analytical queries.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the listing tables in
``folder`` and returns its result lazily. Queries with a plain-SQL statement of their result keep
it beside the code as a ``*_SQL`` constant (DuckDB dialect, over the tables as views); the test
suite runs both and compares.
"""
