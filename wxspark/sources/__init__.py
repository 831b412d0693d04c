"""Readers and writers of report tables, the station catalog and the raw feed."""
