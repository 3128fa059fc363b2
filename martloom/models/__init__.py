"""Staging models, marts and their data tests. Each model transforms input DataFrames into one DataFrame."""
