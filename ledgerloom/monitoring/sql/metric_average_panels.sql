WITH @include samples,
panels (panel, count_minutes) AS (
    VALUES ('consumer_metrics_duration_milliseconds', 1), ('consumer_metrics_packets', 1),
        ('publisher_metrics_message_size_bytes', 1), ('ws_connection_duration_seconds', 5)
)
SELECT panel, instance, labels, eval_time, s.rate AS sum_rate, c.rate AS count_rate,
    s.rate / nullif(c.rate, 0) AS average
FROM (SELECT * FROM evaluated JOIN panels ON metric = panel || '_sum' AND minutes = 5) s
JOIN (SELECT * FROM evaluated JOIN panels ON metric = panel || '_count' AND minutes = count_minutes) c
    USING (panel, instance, labels, eval_time)
WHERE s.rate IS NOT NULL AND c.rate IS NOT NULL
