"""Read-only reports on the register tables. Each report takes DataFrames and returns a DataFrame."""
