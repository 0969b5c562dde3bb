WITH @include history,
versions AS (
    SELECT if(o.type = 'contract', i.contract_id, o.contract_id) AS contract, o.tx_id, o.output_index, o.state_root,
        o.block_height, o.tx_index,
        lower(nullif(regexp_extract(i.utxo_id, '^(?:0x)?([0-9a-fA-F]{68})$', 1), '')) AS spent
    FROM outputs o
    LEFT JOIN inputs i
        ON o.type = 'contract' AND i.type = 'contract' AND i.tx_id = o.tx_id AND i.input_index = o.input_index
    WHERE o.type IN ('contract', 'contract_created') AND contract IS NOT NULL
    QUALIFY o.output_index = max(o.output_index) OVER (PARTITION BY contract, o.tx_id)
)
SELECT contract AS contract_id, row_number() OVER in_order AS version_number, tx_id, output_index, state_root,
    block_height AS valid_from, lead(block_height) OVER in_order AS valid_to,
    '0x' || spent[:64] AS spent_tx_id, ('0x' || spent[65:])::INT AS spent_output_index,
    CASE WHEN version_number = 1 THEN 'first'
        WHEN spent IS NULL THEN 'unknown'
        WHEN '0x' || spent = lag(tx_id || printf('%04x', output_index)) OVER in_order THEN 'linked'
        ELSE 'broken' END AS link
FROM versions
WINDOW in_order AS (PARTITION BY contract ORDER BY block_height, tx_index, tx_id)
