"""Reports and analyses. Each takes marts or staging models, materialized or not, and returns a DataFrame."""
