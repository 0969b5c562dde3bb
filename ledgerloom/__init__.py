"""Export, load, validate and analyse an append-only transaction ledger with Apache Spark."""

__version__ = "0.1.0"
