WITH @include history,
active AS (SELECT DISTINCT owner_id, activity_date FROM spends WHERE owner_id IS NOT NULL),
days (day) AS (
    SELECT activity_date FROM blocks UNION SELECT activity_date FROM transactions
    UNION SELECT activity_date FROM inputs UNION SELECT activity_date FROM receipts
)
SELECT day AS activity_date, (SELECT count(*) FROM blocks b WHERE b.activity_date = day) AS block_count,
    (SELECT count(*) FROM transactions t WHERE t.activity_date = day AND type != 'mint') AS user_transactions,
    (SELECT count(*) FROM transactions t WHERE t.activity_date = day AND type != 'mint' AND status = 'failed')
        AS failed_transactions,
    (SELECT coalesce(sum(mint_amount::HUGEINT & 18446744073709551615), 0) FROM transactions t
        WHERE t.activity_date = day AND type = 'mint')::DECIMAL(38, 0) AS fees,
    (SELECT coalesce(sum(unsigned_gas_used), 0) FROM receipts r
        WHERE r.activity_date = day AND type = 'script_result')::DECIMAL(38, 0) AS gas_used,
    (SELECT count(*) FROM active a WHERE a.activity_date = day) AS active_addresses,
    (SELECT count(*) FROM (SELECT min(activity_date) AS since FROM active GROUP BY owner_id) WHERE since = day)
        AS new_addresses,
    (SELECT count(*) FROM active a JOIN active b USING (owner_id)
        WHERE a.activity_date = day AND b.activity_date = a.activity_date - 1) AS returning_addresses
FROM days
