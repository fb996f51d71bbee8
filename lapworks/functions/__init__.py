"""Scalar functions.

Each takes and returns Spark SQL expression strings, so they can be nested and used in
`selectExpr`, `where`, `expr` and `spark.sql`. All compile to built-in expressions, with no
Python UDFs.
"""
