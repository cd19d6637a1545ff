"""Generic operators over DataFrames: filters, merges, keys, checks, diffs, contracts,
markup extraction, sketches and connected components."""
