"""DataFrame-to-DataFrame steps of the ingest, grouped by stage."""
