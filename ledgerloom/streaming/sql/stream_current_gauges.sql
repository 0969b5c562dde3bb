WITH @include samples
SELECT metric, instance, labels, max(ts) AS last_ts, arg_max(sample_value, ts) AS current_value,
    max(max(micros)) OVER () - max(micros) >= 300000000 AS stale
FROM samples
WHERE metric IN ('ws_streamer_metrics_total_subscriptions', 'ws_user_active_subscriptions', 'up', 'node_load1')
GROUP BY metric, instance, labels
