"""Graph and clustering operators that take and return DataFrames."""
