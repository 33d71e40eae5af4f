"""Column expressions: they take columns and return columns, and never start a job."""
