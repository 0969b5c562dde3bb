"""Test data builders and assertion helpers. All IDs, addresses and amounts are synthetic."""
