"""Job execution utilities: lineage truncation, shared scratch space and concurrent actions."""
