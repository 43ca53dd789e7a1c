"""I/O for input tables, date-partitioned layers, catalog tables and shared scratch space."""
