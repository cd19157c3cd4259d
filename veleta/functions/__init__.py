"""Column expressions: wall-clock time, rounding, weather indices, geometry and text."""
