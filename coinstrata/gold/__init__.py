"""Gold layer: business-level tables for dashboards."""
