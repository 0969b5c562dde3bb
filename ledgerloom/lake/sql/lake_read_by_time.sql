WITH @include history,
timed AS (
    SELECT block_height, floor(epoch(block_time))::BIGINT AS seconds,
        (block_height - min(block_height) OVER ()) // least(3600, (count(*) OVER () + 9) // 10) AS range_number
    FROM blocks
),
spans AS (SELECT min(seconds) AS least_time, max(seconds) AS greatest_time FROM timed GROUP BY range_number),
stored_transactions AS (SELECT seconds FROM transactions JOIN timed USING (block_height)),
stored_receipts AS (SELECT seconds FROM receipts JOIN timed USING (block_height) SEMI JOIN transactions USING (tx_id)),
windows AS (
    SELECT request_id,
        [piece[11:] FOR piece IN string_split(query_string, '&') IF starts_with(piece, 'timestamp=')][-1] AS value,
        TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)::HUGEINT AS opens, opens + 3600 AS closes
    FROM lookup_requests WHERE entity = 'blocks'
)
SELECT request_id,
    (SELECT count(*) FROM spans WHERE least_time <= closes AND greatest_time >= opens) AS ranges_opened,
    (SELECT count(*) FROM timed WHERE seconds BETWEEN opens AND closes) AS block_rows,
    (SELECT count(*) FROM stored_transactions WHERE seconds BETWEEN opens AND closes) AS transaction_rows,
    (SELECT count(*) FROM stored_receipts WHERE seconds BETWEEN opens AND closes) AS receipt_rows,
    (SELECT min(block_height) FROM timed WHERE seconds BETWEEN opens AND closes) AS first_height,
    (SELECT max(block_height) FROM timed WHERE seconds BETWEEN opens AND closes) AS last_height
FROM windows WHERE opens BETWEEN epoch(DATE '1900-01-01') AND epoch(DATE '2201-01-01') - 1
