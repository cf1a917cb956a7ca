"""Transformations from staged rows to dimensions and facts. This package does not write to the warehouse."""
