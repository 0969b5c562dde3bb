WITH @include reports
SELECT tx_id, last(status ORDER BY status_time, update_id) AS status, count(*) AS update_count,
    min(status_time) FILTER (status = 'submitted') AS submitted_at,
    min(status_time) FILTER (status IN ('success', 'failed')) AS confirmed_at,
    epoch_us(confirmed_at) // 1000 - epoch_us(submitted_at) // 1000 AS latency_ms
FROM reports GROUP BY tx_id
