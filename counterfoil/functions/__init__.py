"""Column-level rules. All use built-in Spark expressions, avoiding Python UDFs."""
