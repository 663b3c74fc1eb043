"""Data sources and storage: input tables, landing files and lake tables."""
