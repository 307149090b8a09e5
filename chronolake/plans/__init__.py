"""Named queries: DataFrame in, DataFrame out.

Each module keeps, beside a query's code, a DuckDB statement that states the
same result over the raw tables; the tests compare the two.
"""
