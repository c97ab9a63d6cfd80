"""Readers for the ERP extract, logs and fetched payloads, and writers that merge into stored tables."""
