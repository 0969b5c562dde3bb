WITH @include history,
@include feed,
compared (check_name, item, block_height, declared_count, found_count) AS (
    SELECT 'feed_header', height::VARCHAR, height, header.transactions_count, len(f.transactions) FROM feed f
    UNION ALL SELECT 'feed_statuses', height::VARCHAR, height, len(f.transactions), len(statuses) FROM feed f
    UNION ALL
    SELECT 'block_transactions', block_height::VARCHAR, block_height, header_transactions_count,
        (SELECT count(*) FROM transactions t WHERE t.block_height = b.block_height) FROM blocks b
    UNION ALL
    SELECT 'block_messages', block_height::VARCHAR, block_height, header_message_receipt_count,
        (SELECT count(*) FROM receipts r WHERE r.block_height = b.block_height AND type = 'message_out') FROM blocks b
    UNION ALL
    SELECT 'transaction_inputs', tx_id, block_height, inputs_count,
        (SELECT count(*) FROM inputs i WHERE i.tx_id = t.tx_id) FROM transactions t
    UNION ALL
    SELECT 'transaction_outputs', tx_id, block_height, outputs_count,
        (SELECT count(*) FROM outputs o WHERE o.tx_id = t.tx_id) FROM transactions t
)
SELECT * FROM compared WHERE declared_count != found_count
