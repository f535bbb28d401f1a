"""Streaming loads of the transaction feed into a stored warehouse."""
