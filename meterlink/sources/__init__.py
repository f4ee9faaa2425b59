"""Readers for input tables, download pages, ZIP archives and XML shards."""
