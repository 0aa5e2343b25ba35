"""Guildhall: an order warehouse and its report marts for a handmade-goods marketplace, on Spark."""

__version__ = "0.1.0"
