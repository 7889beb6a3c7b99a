"""Generic DataFrame operators, independent of the employee and order schemas.

They take columns and thresholds as arguments, treat null as a regular key value, and assume that
keys may be heavily skewed.
"""
