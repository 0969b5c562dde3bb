WITH arrivals AS (SELECT height, received_at, count(*) AS deliveries FROM block_feed GROUP BY ALL),
ordered AS (
    SELECT *, count(*) OVER upwards = height - min(height) OVER upwards + 1 AS contiguous,
        max(received_at) OVER upwards AS all_arrived,
        max(height) OVER (ORDER BY received_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM arrivals WINDOW upwards AS (ORDER BY height)
)
SELECT height, deliveries, greatest(earlier - height, 0) AS heights_behind, heights_behind > 0 AS out_of_order,
    contiguous, if(contiguous, all_arrived, NULL) AS releasable_at,
    (epoch_us(releasable_at) - epoch_us(received_at)) // 1000 AS wait_ms
FROM ordered
