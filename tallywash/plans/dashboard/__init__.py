"""Datasets for the cards, charts and tables of the sales dashboard."""
