"""Column expressions: time arithmetic, strict JSON parsing and text scoring."""
