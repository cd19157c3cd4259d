"""I/O layer: input tables, lake tables, scratch storage and web APIs."""
