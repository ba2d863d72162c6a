"""The retail stages, each a function from DataFrames to a DataFrame."""
