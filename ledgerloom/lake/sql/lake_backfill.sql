WITH @include lake_rows,
planned AS (
    SELECT *, highest - lowest AS total, least(3600, (3 * total + 9) // 10) AS size,
        (total + size - 1) // size AS ranges, (total + ranges - 1) // ranges AS even_width,
        lowest + 1 + (height - lowest - 1) // even_width * even_width AS range_start,
        least(range_start + even_width - 1, highest) AS range_end
    FROM batched WHERE height > lowest
)
SELECT range_start, range_end, count(*) FILTER (table_name = 'blocks') AS block_rows,
    count(*) FILTER (table_name = 'transactions') AS transaction_rows,
    count(*) FILTER (table_name = 'receipts') AS receipt_rows,
    range_end - range_start + 1 - block_rows AS missing_heights
FROM planned GROUP BY range_start, range_end
