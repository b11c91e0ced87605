"""Column expressions: exact arithmetic, derived trip measures and the rules."""
