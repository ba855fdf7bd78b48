"""Batch ingestion runs that write partitioned tables, reports, alerts and the ledger."""
