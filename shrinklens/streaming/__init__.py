"""Structured Streaming jobs over the stock-movement ledger."""
