"""Column expressions. All use built-in Spark SQL functions and are independent of the session time zone."""
