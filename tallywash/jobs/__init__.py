"""Batch jobs that read inputs and publish outputs.

Each job takes input and output paths and returns a report. The named queries in this package run a
job on an input directory and return its published output.
"""
