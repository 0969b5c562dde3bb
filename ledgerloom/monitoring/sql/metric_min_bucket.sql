WITH @include samples
SELECT coalesce(action_type, '') AS action_type, eval_time, min(latest) AS min_value, count(*) AS series_count
FROM evaluated
WHERE metric = 'consumer_metrics_duration_milliseconds_bucket' AND minutes = 5 AND latest > 0
    AND le IS DISTINCT FROM '0'
GROUP BY ALL
