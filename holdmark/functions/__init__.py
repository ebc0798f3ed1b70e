"""Column functions: parsing, valuation, rounding and seeded hashing."""
