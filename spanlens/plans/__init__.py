"""Jobs: each one reads the given tables and composes operators into a result."""
