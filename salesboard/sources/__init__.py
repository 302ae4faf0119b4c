"""Readers: raw tables, files and feeds to canonical sale rows."""
