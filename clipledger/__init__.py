"""Analytics for retail coupon ledgers on Apache Spark."""

__version__ = "0.1.0"
