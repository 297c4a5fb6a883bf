"""Schemas, readers, extraction and validation for the twelve source tables."""
