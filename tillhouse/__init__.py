"""Tillhouse: a retail data warehouse on Spark.

Cleans customer, product and transaction feeds, loads them into a star schema, applies streaming updates, and
generates reports.
"""

__version__ = "0.1.0"
