WITH @include history,
calls AS (SELECT * FROM receipts WHERE type = 'call' AND to_contract_id IS NOT NULL),
users AS (
    SELECT to_contract_id, c.activity_date, count(DISTINCT owner_id) AS user_count
    FROM calls c LEFT JOIN spends USING (tx_id) GROUP BY ALL
)
SELECT to_contract_id AS contract_id, activity_date, count(*) AS call_count,
    count(*) FILTER (from_contract_id = '0x' || repeat('0', 64)) AS direct_calls,
    count(DISTINCT tx_id) AS transaction_count, count(DISTINCT tx_id) FILTER (status = 'failed') AS failed_transactions,
    user_count, rank() OVER (PARTITION BY activity_date ORDER BY count(*) DESC) AS day_rank
FROM calls JOIN users USING (to_contract_id, activity_date)
LEFT JOIN (SELECT tx_id, status FROM transactions) USING (tx_id)
GROUP BY to_contract_id, activity_date, user_count
