"""DataFrame operators: typing, validation, the file gate, enrichment, churn, analytics, masking, ledger."""
