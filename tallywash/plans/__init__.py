"""Business logic for employees, orders and the dashboard, composed from the operators.

Each module defines DataFrame transformations, followed by named queries that take
`(spark, data_dir)` and apply them to a directory of input tables. No output is published here.
"""
