"""Ingestion of CSV sources, incoming sales lines and revisions to existing sales records."""
