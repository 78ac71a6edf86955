"""Column expressions and schemas used by the jobs."""
