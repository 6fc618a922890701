"""Column functions: built-in Spark expressions for the scalar rules of the jobs."""
