"""Data quality checks for ledger table constraints that file formats do not enforce."""
