"""Jobs of the lakehouse: ingestion, presentation tables, analyses and reports."""
