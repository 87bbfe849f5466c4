"""Readers for the stored tables and raw payload sources."""
