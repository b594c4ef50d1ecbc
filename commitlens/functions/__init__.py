"""Column expressions used across the jobs; all are built-in Spark functions."""
