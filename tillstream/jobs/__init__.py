"""Batch jobs that publish, repair, consolidate and archive data."""
