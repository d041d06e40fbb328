"""Ingestion of plays: loading, cleaning, validating and applying revisions."""
