"""Column expressions and month helpers shared by the operators. None of them is a UDF."""
