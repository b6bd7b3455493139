"""Pricing operators. They take DataFrames and column names, and are independent of table locations."""
