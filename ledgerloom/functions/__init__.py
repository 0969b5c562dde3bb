"""Column functions for the ledger's value types.

All use built-in Spark expressions, and none depends on the session time zone or ANSI mode.
Parsers return null for invalid input; use `columns.require_parsed` to raise an error instead.
"""
