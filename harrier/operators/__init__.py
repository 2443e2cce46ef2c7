"""Table operators: DataFrame in, DataFrame out, column names as parameters."""
