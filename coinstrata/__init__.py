"""Cryptocurrency market snapshots on Spark: raw Bronze, validated Silver, business-ready Gold."""

__version__ = "0.1.0"
