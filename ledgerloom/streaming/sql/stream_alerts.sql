WITH @include samples,
checked AS (
    SELECT *, if(metric = 'up', 'service_down', 'high_load') AS alert_name,
        if(metric = 'up', sample_value = 0, sample_value > 0.5) AS met
    FROM samples WHERE metric IN ('up', 'node_load1')
),
linked AS (
    SELECT *, lead(ts) OVER series AS next_ts,
        (lag(met) OVER series AND micros - lag(micros) OVER series <= 300000000) IS NOT TRUE AS starts
    FROM checked WINDOW series AS (PARTITION BY metric, instance, labels ORDER BY ts)
),
runs AS (
    SELECT *, max(ts) FILTER (starts) OVER (PARTITION BY metric, instance, labels ORDER BY ts) AS pending_at
    FROM linked WHERE met
)
SELECT alert_name, instance, labels, pending_at,
    min(ts) FILTER (micros - epoch_us(pending_at) >= 120000000) AS firing_at, max(ts) AS last_at,
    last(next_ts ORDER BY ts) AS resolved_at, count(*) AS sample_count
FROM runs GROUP BY alert_name, instance, labels, pending_at HAVING firing_at IS NOT NULL
