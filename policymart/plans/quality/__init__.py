"""Integrity checks and audits for the history and fact tables."""
