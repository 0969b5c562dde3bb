WITH @include samples
SELECT metric, eval_time, sum(latest) AS total, count(*) AS series_count
FROM evaluated
WHERE metric IN ('publisher_metrics_messages_throughput', 'publisher_metrics_error_rates') AND minutes = 5
GROUP BY ALL
