"""Maintenance jobs that repair, consolidate and archive stored data."""
