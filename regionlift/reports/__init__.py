"""Report transformations. Each takes DataFrames, usually labelled sessions, and returns a DataFrame."""
