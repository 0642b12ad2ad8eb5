"""Native Spark expressions that run in the JVM. Arguments are column names or SQL expressions.

Helpers that are usually nested in other expressions return SQL strings; the rest return a Column.
"""
