"""The analyses: each function takes input DataFrames and returns a result DataFrame."""
