"""The analyses and transformations, as functions from DataFrames to DataFrames."""
