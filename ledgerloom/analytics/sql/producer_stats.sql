WITH @include history,
daily AS (
    SELECT b.producer_address, b.activity_date, count(*) AS block_count,
        avg(epoch_us(b.block_time) // 1000000 - epoch_us(p.block_time) // 1000000) AS mean_interval_seconds,
        list_sort(list(epoch_us(b.created_at) // 1000 - epoch_us(b.block_time) // 1000)) AS delays
    FROM blocks b LEFT JOIN blocks p ON p.block_height = b.block_height - 1
    WHERE b.producer_address IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(block_count + 1) // 2] AS median_propagation_ms,
    delays[(95 * block_count + 99) // 100] AS p95_propagation_ms, delays[-1] AS max_propagation_ms
FROM daily
