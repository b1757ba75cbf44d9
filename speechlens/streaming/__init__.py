"""Structured Streaming jobs: latest-version ingest, running word counts, daily counts, first appearances, late rows."""
