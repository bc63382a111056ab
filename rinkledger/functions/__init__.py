"""Column expressions for domain rules shared by all jobs."""
