WITH @include history,
parsed AS (
    SELECT request_id, requested_at,
        [piece[11:] FOR piece IN string_split(query_string, '&') IF starts_with(piece, 'timestamp=')][-1] AS value,
        TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT) AS number,
        if(number BETWEEN epoch(DATE '1900-01-01') AND epoch(DATE '2201-01-01') - 1, number, NULL) AS seconds,
        seconds IS NOT NULL AS valid, to_timestamp(seconds) AS from_time, to_timestamp(seconds + 3600) AS until_time
    FROM lookup_requests WHERE entity = 'blocks'
),
counted AS (
    SELECT request_id, count(*) FILTER (block_time < from_time) AS blocks_before,
        count(*) FILTER (block_time = from_time) AS blocks_equal,
        count(*) FILTER (block_time > from_time) AS blocks_after,
        count(*) FILTER (block_time BETWEEN from_time AND until_time) AS blocks_between,
        count(*) FILTER (block_time > from_time AND block_time < until_time) AS blocks_inside,
        count(*) FILTER (epoch_us(block_time) >= epoch_us(requested_at) - 172800000000) AS blocks_recent
    FROM parsed LEFT JOIN blocks ON true WHERE valid GROUP BY request_id
)
SELECT request_id, valid, from_time, until_time, counted.* EXCLUDE (request_id)
FROM parsed LEFT JOIN counted USING (request_id)
