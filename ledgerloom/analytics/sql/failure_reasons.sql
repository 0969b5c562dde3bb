WITH @include history,
failures AS (
    SELECT contract_id, type AS failure_type, if(type = 'panic', panic_reason, unsigned_ra) AS reason_code, tx_id,
        count(*) AS n, max(block_height) AS height
    FROM receipts WHERE type IN ('panic', 'revert') AND contract_id IS NOT NULL AND reason_code IS NOT NULL
    GROUP BY ALL
),
gas AS (SELECT tx_id, sum(unsigned_gas_used) AS used FROM receipts WHERE type = 'script_result' GROUP BY ALL)
SELECT contract_id, failure_type, reason_code::DECIMAL(38, 0) AS reason_code, sum(n)::BIGINT AS failure_count,
    sum(n) / sum(sum(n)) OVER (PARTITION BY contract_id) AS share, max(height) AS last_height,
    coalesce(sum(used), 0)::DECIMAL(38, 0) AS wasted_gas
FROM failures LEFT JOIN gas USING (tx_id) GROUP BY contract_id, failure_type, reason_code
