"""Column expressions: array math, deterministic random numbers, text processing and user-defined functions."""
