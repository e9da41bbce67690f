"""Column expressions: feed field parsing, time conversion and geodesy."""
