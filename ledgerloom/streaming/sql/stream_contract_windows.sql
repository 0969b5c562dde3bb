WITH @include history
SELECT contract_id, to_timestamp((epoch_us(block_time) // 900000000 - back) * 900) AS window_start,
    count(*) AS receipt_count, count(*) FILTER (type IN ('log', 'log_data')) AS log_count,
    count(*) FILTER (type IN ('panic', 'revert')) AS failure_count, max(block_height) AS last_height
FROM receipts, range(4) quarters (back)
WHERE contract_id != '0x' || repeat('0', 64) GROUP BY ALL
