"""Column-level functions: parsing, rounding, periods, labels, verdicts."""
