"""Fulfillment analytics on Spark: streaming views over marketplace events, validated by reconciliation."""

__version__ = "0.1.0"
