"""Column expressions and array conversions. None of these functions triggers a Spark job."""
