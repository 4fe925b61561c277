"""Continuous and incremental loads of landed records."""
