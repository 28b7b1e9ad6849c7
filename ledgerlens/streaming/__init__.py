"""Streaming ingest of arriving ledger files."""
