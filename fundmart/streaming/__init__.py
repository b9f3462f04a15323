"""Structured Streaming ingestion: cleaned transactions, running state totals and fetched prices."""
