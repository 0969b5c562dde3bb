WITH @include history,
ordered AS (
    SELECT concat_ws('-', block_height, tx_index, receipt_index) AS place, weight,
        row_number() OVER chain - 1 AS row_index,
        (sum(weight) OVER chain - weight) // least(104857600, (sum(weight) OVER () + 19) // 20) AS file_number
    FROM (SELECT *, 200 + coalesce(length(data), 0) AS weight FROM receipts)
    WINDOW chain AS (ORDER BY block_height, tx_index, receipt_index, tx_id)
)
SELECT file_number::BIGINT AS file_number, min(row_index) AS first_row, count(*) AS row_count,
    sum(weight)::BIGINT AS size_bytes, arg_min(place, row_index) AS first_cursor,
    arg_max(place, row_index) AS last_cursor
FROM ordered GROUP BY ALL
