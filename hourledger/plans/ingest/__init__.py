"""Feed ingestion into the store: staging, validation, loads, merges and the audit trail."""
