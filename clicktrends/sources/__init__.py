"""Readers and writers: landing JSON files and lines, the clean table, the report CSV."""
