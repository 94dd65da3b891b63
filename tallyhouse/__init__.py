"""Tallyhouse: Spark pipelines that turn an online shop's raw feeds into a warehouse, data marts and reports."""

__version__ = "0.1.0"
