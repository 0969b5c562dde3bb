WITH @include history,
i AS (
    SELECT tx_id, count(*) AS n, any_value(coalesce(owner_id, recipient_address) ORDER BY input_index) AS payer,
        sum(unsigned_amount) FILTER (type = 'message' OR type = 'coin' AND asset_id = '0x' || repeat('ba', 32)) AS base
    FROM inputs GROUP BY ALL
),
o AS (
    SELECT tx_id, count(*) AS n,
        sum(unsigned_amount) FILTER (type IN ('coin', 'change', 'variable') AND asset_id = '0x' || repeat('ba', 32))
            AS base
    FROM outputs GROUP BY ALL
),
r AS (
    SELECT tx_id, count(*) AS n,
        first(to_contract_id ORDER BY receipt_index) FILTER (type = 'call') AS first_contract,
        last(result ORDER BY receipt_index) FILTER (type = 'script_result') AS result,
        last(gas_used ORDER BY receipt_index) FILTER (type = 'script_result') AS gas_used
    FROM receipts GROUP BY ALL
)
SELECT tx_id, block_height, type, status, coalesce(i.n, 0) AS input_rows, coalesce(o.n, 0) AS output_rows,
    coalesce(r.n, 0) AS receipt_rows, payer, first_contract, result, gas_used,
    coalesce(i.base, 0)::DECIMAL(38, 0) AS base_in, coalesce(o.base, 0)::DECIMAL(38, 0) AS base_out
FROM transactions LEFT JOIN i USING (tx_id) LEFT JOIN o USING (tx_id) LEFT JOIN r USING (tx_id)
