WITH @include lake_rows
SELECT block_height AS blockHeight, type AS receiptType, 'devnet' AS network,
    lowest + (block_height - lowest) // width * width AS batch_start, block_seconds AS blockTime,
    count(*) AS receipt_count, count(DISTINCT tx_id) AS transaction_count
FROM feed_receipts, grid
WHERE block_height BETWEEN lowest + (highest - lowest) // 4 AND highest - (highest - lowest) // 4
GROUP BY ALL
