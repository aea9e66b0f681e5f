"""Column expressions for text parsing, UTC date parts, CSV fields, hashing and geometry."""
