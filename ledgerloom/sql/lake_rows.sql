@include feed,
@include feed_receipts,
lake_tables AS (SELECT unnest(['blocks', 'transactions', 'receipts']) AS table_name),
lake_rows AS (
    SELECT 'blocks' AS table_name, height, block_seconds, 300 AS weight FROM feed
    UNION ALL
    SELECT 'transactions', block_height, block_seconds, 200 + coalesce(octet_length(t.raw_payload), 0) FROM paired
    UNION ALL
    SELECT 'receipts', block_height, block_seconds, 100 + coalesce(data_length, 0) FROM feed_receipts
),
grid AS (
    SELECT min(height) AS lowest, max(height) AS highest, least(3600, (count(*) + 9) // 10) AS width FROM feed
),
batched AS (
    SELECT *, batch_start + width - 1 AS batch_end
    FROM (SELECT *, lowest + (height - lowest) // width * width AS batch_start FROM lake_rows, grid)
),
complete_batches AS (
    SELECT batch_start FROM batched WHERE table_name = 'blocks' GROUP BY batch_start, batch_end, lowest
    QUALIFY sum(count(*)) OVER (ORDER BY batch_start) = batch_end - lowest + 1
),
exported AS (SELECT * FROM batched SEMI JOIN complete_batches USING (batch_start))
