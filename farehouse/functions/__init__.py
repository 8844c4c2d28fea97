"""Column expressions. Each takes column names or SQL expressions and uses only Spark built-ins."""
