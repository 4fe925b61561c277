"""DataFrame-to-DataFrame steps of the warehouse: conform, dedupe, silver, marts, quality, reports."""
