"""Column expressions for the value-level rules shared by all jobs."""
