"""Column expressions: label codes, feature checks, scaling and metric formulas."""
