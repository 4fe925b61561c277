"""Whole jobs: per-query entry points, the warehouse rebuild and the full refresh."""
