"""Readers and writers of landed data: Parquet tables, JSON and CSV records, API pages, the landing manifest."""
