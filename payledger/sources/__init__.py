"""Readers and writers: landed tables, typed ingest, the ledger store."""
