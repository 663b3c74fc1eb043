"""Exact daily and per-coin analytics over the Silver history."""
