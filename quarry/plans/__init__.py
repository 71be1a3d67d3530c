"""The analyses, one module per entity or theme; each function maps DataFrames to a DataFrame."""
