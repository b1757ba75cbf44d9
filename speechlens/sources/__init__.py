"""Reading the speech tables, ingest with quarantine, merging later batches, CSV export and scan."""
