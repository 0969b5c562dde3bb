WITH @include lake_rows
SELECT table_name, batch_start, batch_end,
    printf('v1/mainnet/%s/%010d-%010d', table_name, batch_start, batch_end) AS location,
    count(height) AS row_count, max(batch_end) OVER () AS saved_height
FROM (SELECT DISTINCT lake_tables.table_name, batch_start, batch_end FROM exported, lake_tables)
LEFT JOIN exported USING (table_name, batch_start, batch_end)
GROUP BY table_name, batch_start, batch_end
