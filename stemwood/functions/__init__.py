"""Column functions for text, numbers, times and stored formulas."""
