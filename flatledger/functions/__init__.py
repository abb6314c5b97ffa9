"""Column expressions for parsing listing text, HTML and JSON within Spark."""
