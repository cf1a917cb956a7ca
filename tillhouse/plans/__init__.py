"""Batch jobs that write to the warehouse: full loads, enrichment, incremental updates and report publishing."""
