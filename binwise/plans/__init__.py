"""Domain jobs as pure functions from DataFrames to DataFrames."""
