WITH @include history,
first_spends AS (SELECT DISTINCT ON (utxo_id) * FROM spends ORDER BY block_height, tx_index, input_index, tx_id)
SELECT utxo_id, to_address, c.asset_id, c.unsigned_amount::DECIMAL(38, 0) AS amount, c.block_height AS created_height,
    if(s.tx_id IS NULL, 'unspent', 'spent') AS status, s.tx_id AS spent_tx_id, s.block_height AS spent_height,
    s.block_height - c.block_height AS age_blocks,
    epoch_us(s.block_time) // 1000000 - epoch_us(c.block_time) // 1000000 AS age_seconds
FROM coins c LEFT JOIN first_spends s USING (utxo_id)
