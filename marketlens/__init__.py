"""Spark warehouse loads, reports, statistics and delivery-time models for online marketplaces."""

__version__ = "0.1.0"
