WITH @include history,
tip AS (SELECT * FROM blocks ORDER BY block_height DESC LIMIT 1)
SELECT b.block_height, row_number() OVER (ORDER BY b.block_height DESC)::INT AS recency, b.producer_address,
    b.block_time, (SELECT count(*) FROM transactions t WHERE t.block_height = b.block_height) AS transaction_count,
    (SELECT count(*) FROM transactions t WHERE t.block_height = b.block_height AND status = 'failed') AS failed_count,
    epoch_us(tip.block_time) // 1000000 - epoch_us(b.block_time) // 1000000 AS age_seconds
FROM blocks b JOIN tip ON b.block_height > tip.block_height - 600
