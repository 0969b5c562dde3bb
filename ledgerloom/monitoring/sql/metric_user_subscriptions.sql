WITH @include samples
SELECT coalesce(user_name, '') AS user_name, eval_time, avg(latest) AS average_subscriptions, count(*) AS series_count
FROM evaluated WHERE metric = 'ws_user_active_subscriptions' AND minutes = 5
GROUP BY ALL
