"""Inventory replenishment on Spark.

From order exports and order lines, build the daily sales fact, an estimated
stock snapshot and reorder recommendations, keep them in keyed marts by full,
incremental or streaming refresh, and report on them.
"""

__version__ = "0.1.0"
