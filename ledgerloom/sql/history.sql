blocks AS (SELECT DISTINCT *, timezone('UTC', block_time)::DATE AS activity_date FROM hist_blocks),
transactions AS (SELECT DISTINCT *, timezone('UTC', block_time)::DATE AS activity_date FROM hist_transactions),
inputs AS (
    SELECT DISTINCT *, timezone('UTC', block_time)::DATE AS activity_date,
        amount::HUGEINT & 18446744073709551615 AS unsigned_amount
    FROM hist_inputs
),
outputs AS (
    SELECT DISTINCT *, timezone('UTC', block_time)::DATE AS activity_date,
        amount::HUGEINT & 18446744073709551615 AS unsigned_amount
    FROM hist_outputs
),
receipts AS (
    SELECT DISTINCT *, timezone('UTC', block_time)::DATE AS activity_date,
        COLUMNS(['amount', 'val', 'ra', 'gas_used'])::HUGEINT & 18446744073709551615 AS "unsigned_\0"
    FROM hist_receipts
),
messages AS (
    SELECT DISTINCT *, timezone('UTC', block_time)::DATE AS activity_date,
        amount::HUGEINT & 18446744073709551615 AS unsigned_amount
    FROM hist_messages
),
coins AS (
    SELECT *, tx_id || printf('%04x', output_index) AS utxo_id
    FROM outputs WHERE type IN ('coin', 'change', 'variable')
),
spends AS (SELECT * FROM inputs WHERE type = 'coin'),
effective_receipts AS (
    SELECT * FROM receipts WHERE tx_id IN (SELECT tx_id FROM transactions WHERE status = 'success')
)
