"""Column expressions for clinical categories, risk rules, exact ratios and numeric parsing."""
