"""Shared storage: small files, scratch tables and versioned tables."""
