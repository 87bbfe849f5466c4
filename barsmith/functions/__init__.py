"""Column expressions shared by the operators: interval widths, time and numeric helpers."""
