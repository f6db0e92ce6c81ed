"""Readers for the ledger's raw files and Parquet tables."""
