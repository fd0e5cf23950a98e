"""Schemas, readers, writers and job working directories."""
