"""Column functions shared by the operators (all built-in Spark expressions)."""
