samples AS (
    SELECT DISTINCT *, epoch_us(ts) AS micros FROM metric_samples WHERE NOT isnan(sample_value)
),
label_values AS (
    SELECT labels, max(value) FILTER (name = 'action_type') AS action_type, max(value) FILTER (name = 'le') AS le,
        max(value) FILTER (name = 'subject') AS subject, max(value) FILTER (name = 'user_name') AS user_name
    FROM (
        SELECT labels, unnest(regexp_extract_all(labels, '([^,="]+)="([^"]*)"', 1)) AS name,
            unnest(regexp_extract_all(labels, '([^,="]+)="([^"]*)"', 2)) AS value
        FROM (SELECT DISTINCT labels FROM samples)
    )
    GROUP BY labels
),
windowed AS (
    SELECT metric, instance, labels, minutes, to_timestamp(minute * 60) AS eval_time, micros, sample_value,
        lag(sample_value) OVER (PARTITION BY metric, instance, labels, minutes, minute ORDER BY ts) AS previous
    FROM (SELECT *, micros // 60000000 + unnest(range(7)) AS minute FROM samples), (SELECT unnest([1, 5]) AS minutes)
    WHERE micros > (minute - minutes) * 60000000 AND micros <= minute * 60000000
),
evaluated AS (
    SELECT * FROM (
        SELECT metric, instance, labels, minutes, eval_time, arg_max(sample_value, micros) AS latest,
            sum(if(sample_value < previous, sample_value, sample_value - previous)) AS increase,
            increase / ((max(micros) - min(micros)) / 1e6) AS rate
        FROM windowed GROUP BY metric, instance, labels, minutes, eval_time
    ) LEFT JOIN label_values USING (labels)
)
