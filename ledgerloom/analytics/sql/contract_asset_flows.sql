WITH @include history,
sides AS (
    SELECT tx_id, type, asset_id, unnest([to_contract_id, from_contract_id]) AS contract_id,
        unnest([unsigned_amount, 0]) AS gained, unnest([0, unsigned_amount]) AS lost
    FROM effective_receipts WHERE type IN ('call', 'transfer', 'transfer_out') AND asset_id IS NOT NULL AND amount != 0
)
SELECT contract_id, asset_id, sum(gained)::DECIMAL(38, 0) AS inflow, sum(lost)::DECIMAL(38, 0) AS outflow,
    sum(gained - lost)::DECIMAL(38, 0) AS net_flow,
    sum(if(type = 'transfer_out', lost, 0))::DECIMAL(38, 0) AS paid_to_addresses,
    count(DISTINCT tx_id) AS transaction_count
FROM sides WHERE contract_id != '0x' || repeat('0', 64) GROUP BY ALL
