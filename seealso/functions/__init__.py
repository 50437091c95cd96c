"""Column expressions for rounding, UTC time, page paths and text."""
