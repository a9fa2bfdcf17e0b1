"""Column-level functions: timestamp parsing, relational conversions and lake paths."""
