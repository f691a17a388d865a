"""Structured Streaming jobs: ledger upsert and incremental rescoring."""
