"""Column expressions composed of Spark's built-in functions.

Arguments are column names or SQL expressions, passed as strings.
"""
