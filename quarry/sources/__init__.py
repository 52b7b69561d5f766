"""Readers, writers and landed-file handling."""
