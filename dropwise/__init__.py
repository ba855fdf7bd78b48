"""Spark jobs for a bank's hourly file drops: whole-file validation against
declarative contracts, enrichment, idempotent partitioned writes, an
append-only ingestion ledger, streaming ingestion, and churn, billing and
revenue analytics. Start from ``dropwise.jobs`` or ``dropwise.plans``."""

__version__ = "0.1.0"
