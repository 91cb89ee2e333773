"""Readers and writers: table scans, session shards, CSV/TSV exchange files."""
