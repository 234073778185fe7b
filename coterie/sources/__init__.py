"""Readers and writers for typed tables, CSV exports and detection run folders."""
