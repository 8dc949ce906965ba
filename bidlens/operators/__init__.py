"""Table-level operators: DataFrame in, DataFrame out, built from Column expressions."""
