"""Table-level operators, grouped by domain."""
