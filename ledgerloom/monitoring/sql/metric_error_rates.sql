WITH @include samples
SELECT coalesce(subject, '') AS subject, eval_time, sum(rate) AS errors_per_second, count(*) AS series_count
FROM evaluated WHERE metric = 'publisher_metrics_error_rates' AND minutes = 5 AND rate IS NOT NULL
GROUP BY ALL
