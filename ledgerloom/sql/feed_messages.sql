feed_messages AS (
    SELECT block_height, block_time, message_index, replace(kind, 'message_', '') AS type,
        '0x' || lower(hex(COLUMNS(['sender', 'recipient', 'nonce', 'data']))),
        ((COLUMNS(['amount', 'da_height'])::HUGEINT + 9223372036854775808)
            % 18446744073709551616 - 9223372036854775808)::BIGINT
    FROM (
        SELECT *, unnest(item) FROM (
            SELECT height AS block_height, to_timestamp(block_seconds) AS block_time,
                unnest(range(len(events)))::INT AS message_index, unnest(events) AS item
            FROM feed
        )
    )
    WHERE kind IN ('message_imported', 'message_consumed')
)
