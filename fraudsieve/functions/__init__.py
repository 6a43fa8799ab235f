"""Column expressions: calendar fields, money, hashes, CSV fields and credible intervals."""
