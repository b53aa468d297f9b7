"""Analyses of the registration data. Each is a function that takes DataFrames and returns a DataFrame; `queries`
binds them to a data folder."""
