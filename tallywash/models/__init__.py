"""Imputation, forecasting and scoring models trained on the tables.

Models are fitted from aggregates. Only a few values are collected to the driver, and their number
depends on the model, never on the data.
"""
