"""Analytics over the relational history. Amounts are unsigned and summed as decimals to keep them exact."""
