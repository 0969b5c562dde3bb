feed AS (
    SELECT DISTINCT ON (height) *, header.tai64 - 4611686018427387914 AS block_seconds FROM block_feed
),
paired AS (
    SELECT *, '0x' || lower(hex(s.id)) AS tx_id, to_timestamp(block_seconds) AS block_time
    FROM (
        SELECT height AS block_height, block_seconds, header, '0x' || lower(hex(producer)) AS producer,
            least(len(transactions), len(statuses)) AS pairs,
            unnest(range(len(transactions)))::INT AS tx_index, unnest(transactions) AS t, unnest(statuses) AS s
        FROM feed
    )
    WHERE tx_index < pairs
)
