WITH @include history,
i AS (SELECT tx_id, count(*) AS n, string_agg(type, ',' ORDER BY input_index) AS types FROM inputs GROUP BY ALL),
o AS (SELECT tx_id, count(*) AS n, string_agg(type, ',' ORDER BY output_index) AS types FROM outputs GROUP BY ALL),
r AS (SELECT tx_id, count(*) AS n, string_agg(type, ',' ORDER BY receipt_index) AS types FROM receipts GROUP BY ALL),
m AS (
    SELECT block_height, count(*) AS n, string_agg(type, ',' ORDER BY message_index) AS types
    FROM messages GROUP BY ALL
)
SELECT block_height, producer_address, b.block_time, count(tx_id) AS transaction_count,
    coalesce(sum(i.n), 0)::BIGINT AS input_count, coalesce(sum(o.n), 0)::BIGINT AS output_count,
    coalesce(sum(r.n), 0)::BIGINT AS receipt_count, coalesce(m.n, 0) AS message_count,
    coalesce(
        string_agg(type || concat('(', i.types, '|', o.types, '|', r.types, ')'), ';' ORDER BY tx_index, tx_id), ''
    ) AS outline,
    coalesce(m.types, '') AS message_types
FROM blocks b LEFT JOIN m USING (block_height) LEFT JOIN transactions USING (block_height)
LEFT JOIN i USING (tx_id) LEFT JOIN o USING (tx_id) LEFT JOIN r USING (tx_id)
GROUP BY ALL
