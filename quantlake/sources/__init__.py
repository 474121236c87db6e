"""Readers of stored tables and of landed vendor responses."""
