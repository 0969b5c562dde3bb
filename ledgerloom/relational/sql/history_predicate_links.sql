WITH @include feed,
@include feed_inputs,
uses AS (
    SELECT tx_id, input_index, block_height, tx_index, imported, coalesce(owner, recipient) AS predicate_address,
        if(type LIKE 'message%', '0x' || repeat('ba', 32), asset_id) AS asset_id, predicate AS bytecode
    FROM (
        SELECT *, owner_id AS owner, recipient_address AS recipient, true AS imported FROM hist_inputs
        UNION ALL BY NAME SELECT *, false AS imported FROM feed_inputs
    )
    WHERE predicate NOT IN ('', '0x')
),
links AS (
    SELECT * FROM uses WHERE tx_id IS NOT NULL AND predicate_address IS NOT NULL AND asset_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id, input_index ORDER BY imported DESC, block_height, tx_index) = 1
)
SELECT tx_id, input_index, predicate_address, concat_ws('-', block_height, tx_index, input_index) AS cursor, asset_id,
    bytecode, min(block_height) OVER (PARTITION BY predicate_address) AS first_height, imported
FROM links
