"""Ledger analyses and the distributed operators they share. All take and return DataFrames."""
