"""Models that are fitted on, and applied to, DataFrames."""
