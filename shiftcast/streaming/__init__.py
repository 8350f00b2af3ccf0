"""Incremental maintenance of daily ledger totals: a structured stream and batch upserts."""
