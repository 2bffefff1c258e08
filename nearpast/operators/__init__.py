"""Joins and aggregations that take DataFrames and return DataFrames."""
