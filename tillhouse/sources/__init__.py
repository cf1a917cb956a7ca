"""Data sources and sinks: landing tables, CSV feeds, databases and warehouse storage."""
