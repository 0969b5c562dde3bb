WITH @include history,
@include feed,
@include feed_messages,
records AS (
    SELECT nonce, type, block_height, message_index, recipient, amount FROM messages
    UNION ALL SELECT nonce, type, block_height, message_index, recipient, amount FROM feed_messages
)
SELECT nonce,
    CASE WHEN bool_and(type = 'imported') THEN 'pending' WHEN bool_and(type = 'consumed') THEN 'unmatched'
        ELSE 'consumed' END AS state,
    first(recipient ORDER BY type DESC, block_height, message_index) AS recipient,
    (first(amount ORDER BY type DESC, block_height, message_index)::HUGEINT & 18446744073709551615)::DECIMAL(38, 0)
        AS amount,
    min(block_height) FILTER (type = 'imported') AS imported_height,
    min(block_height) FILTER (type = 'consumed') AS consumed_height, consumed_height - imported_height AS wait_blocks
FROM records WHERE nonce IS NOT NULL AND type IN ('imported', 'consumed') GROUP BY nonce
