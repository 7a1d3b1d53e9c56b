"""Readers and writers: raw export tables, watch files, TSV, SQLite."""
