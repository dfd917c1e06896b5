"""Table operators: plain functions from DataFrames to DataFrames (or to written tables)."""
