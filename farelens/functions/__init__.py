"""Domain-independent column expressions that run inside Spark's generated code."""
