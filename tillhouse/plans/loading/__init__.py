"""Ingestion and export jobs: initial load, dumps, sign-ups and incremental changes."""
