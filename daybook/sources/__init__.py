"""Readers of the ledger's source tables and the warehouse that stores marts."""
