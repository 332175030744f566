"""Column expressions. All of them are row-wise, so they also apply to streaming DataFrames."""
