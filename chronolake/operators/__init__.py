"""Reusable DataFrame operators: rollups, latest-per-key, sequence windows."""
