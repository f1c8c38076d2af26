"""Review analytics reports. Each takes DataFrames and returns a DataFrame."""
