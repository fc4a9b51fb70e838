"""Column-level functions: dates, casts, strings, arithmetic rules."""
