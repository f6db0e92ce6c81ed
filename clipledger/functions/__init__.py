"""Column expressions for the ledger's business rules. All use built-in Spark functions, with no Python UDFs."""
