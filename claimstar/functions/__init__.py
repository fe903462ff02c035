"""Column expressions that use only Spark built-ins. Inputs are column names or SQL expressions."""
