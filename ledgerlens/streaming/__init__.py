"""Structured Streaming jobs over arriving ledger and alert rows."""
