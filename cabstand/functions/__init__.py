"""Column expressions for parsing, calendar fields, geospatial data, search and serialization.

A ``str`` argument is a column name or any SQL expression. Longer formulas are written in SQL so
they reach Spark in one call instead of one per operator, and can be exposed to SQL users
unchanged.
"""
