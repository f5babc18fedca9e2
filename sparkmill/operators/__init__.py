"""Table operators, grouped by subject. Each takes and returns DataFrames."""
