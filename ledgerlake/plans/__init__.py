"""Query plans: the ledger's tables as lazy DataFrames and the business questions over them."""
