"""Schemas, validation and file tracking for submitted forms."""
