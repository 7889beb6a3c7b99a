"""Profiling, cleaning, matching and reporting of employee records."""
