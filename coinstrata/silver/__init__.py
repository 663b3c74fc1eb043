"""Silver layer: validated, typed data with one row per entity and date."""
