"""Column expressions for arithmetic, block grids, seeded randomness and strict JSON parsing."""
