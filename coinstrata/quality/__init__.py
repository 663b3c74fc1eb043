"""Data quality reports on the completeness, freshness and consistency of each layer."""
