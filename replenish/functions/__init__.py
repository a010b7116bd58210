"""Column functions: purchase and run times, and the reorder-policy formulas."""
