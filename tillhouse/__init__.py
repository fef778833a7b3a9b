"""Tillhouse: an order warehouse for restaurants, built on Spark.

It ingests JSON responses from an online ordering service into operational tables, maintains a
star schema on top of them, and provides restaurant sales analytics.
"""

__version__ = "0.2.0"
