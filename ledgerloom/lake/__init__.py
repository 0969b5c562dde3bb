"""Data lake storage for blocks, transactions and receipts, as compressed files named by block height range."""
