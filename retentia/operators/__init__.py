"""DataFrame operators of the pipeline: each takes and returns DataFrames."""
