WITH @include samples,
buckets AS (
    SELECT *, if(isfinite(TRY_CAST(le AS DOUBLE)), TRY_CAST(le AS DOUBLE), NULL) AS bound,
        max(increase) FILTER (le = '+Inf') OVER (PARTITION BY instance, action_type, eval_time) AS observed
    FROM evaluated
    WHERE metric = 'consumer_metrics_duration_milliseconds_bucket' AND minutes = 1 AND increase IS NOT NULL
        AND action_type IS NOT NULL
),
histograms AS (
    SELECT action_type, eval_time, instance, coalesce(min(bound) FILTER (increase >= observed), max(bound)) AS longest
    FROM buckets WHERE observed > 0 AND bound IS NOT NULL GROUP BY ALL
)
SELECT action_type, eval_time, max(longest) AS max_duration_ms, count(*) AS instance_count
FROM histograms GROUP BY ALL
