WITH @include history,
span AS (SELECT min(block_height) AS lowest, max(block_height) AS highest FROM blocks)
SELECT block_height, producer_address, b.block_time, count(tx_id) AS transaction_count,
    coalesce(string_agg(tx_id, ',' ORDER BY tx_index, tx_id), '') AS tx_ids,
    coalesce(string_agg(type, ',' ORDER BY tx_index, tx_id), '') AS tx_types
FROM blocks b LEFT JOIN transactions USING (block_height), span
WHERE block_height BETWEEN lowest + (highest - lowest) // 4 AND highest - (highest - lowest) // 4
GROUP BY ALL
