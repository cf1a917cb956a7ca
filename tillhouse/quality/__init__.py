"""Data quality validation for warehouse loads: constraint checks, profiling and reconciliation."""
