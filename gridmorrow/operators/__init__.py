"""Transformations from DataFrames to DataFrames. None of them reads, writes or starts a job."""
