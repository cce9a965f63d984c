"""The shop's business transformations, which return DataFrames or write to a warehouse."""
