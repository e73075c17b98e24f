"""Read inputs and write outputs on any file system accessible to Spark."""
