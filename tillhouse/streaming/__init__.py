"""Structured Streaming jobs that keep the warehouse current as transactions and master data arrive."""
