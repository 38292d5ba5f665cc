"""DataFrame operators grouped by domain. Each takes and returns DataFrames."""
