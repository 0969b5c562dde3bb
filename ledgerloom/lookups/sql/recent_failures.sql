WITH @include history
SELECT block_height || '-' || tx_index AS "cursor", tx_id, type, block_time
FROM transactions
WHERE status = 'failed' AND epoch_us(block_time) >= (SELECT epoch_us(max(block_time)) - 7 * 86400000000 FROM blocks)
ORDER BY block_height DESC, tx_index DESC, tx_id DESC
LIMIT 100
