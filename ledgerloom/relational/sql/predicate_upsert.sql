WITH @include history,
@include feed,
@include feed_inputs,
uses AS (
    SELECT coalesce(owner_id, recipient_address) AS predicate_address, block_height, tx_index, input_index, tx_id,
        block_time, predicate, false AS in_feed
    FROM inputs
    UNION ALL
    SELECT coalesce(owner, recipient), block_height, tx_index, input_index, tx_id, block_time, predicate, true
    FROM feed_inputs ANTI JOIN inputs USING (block_height, tx_index, input_index, tx_id)
)
SELECT predicate_address, block_height AS first_height, tx_id AS first_tx_id, block_time, predicate AS bytecode,
    count(*) OVER same AS use_count, max(block_height) OVER same AS last_height,
    bool_and(in_feed) OVER same AS inserted
FROM uses WHERE predicate NOT IN ('', '0x') AND predicate_address IS NOT NULL
WINDOW same AS (PARTITION BY predicate_address)
QUALIFY row_number() OVER (PARTITION BY predicate_address ORDER BY block_height, tx_index, input_index, tx_id) = 1
