"""Jobs and the catalog of named queries over a ledger's source tables."""
