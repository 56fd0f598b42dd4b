"""Data profiling for raw sources: shape, missing values, distributions, cardinality and duplicates."""
