WITH @include history,
flows AS (
    SELECT activity_date, coalesce(unsigned_amount, 0) AS deposit, NULL AS withdrawal,
        EXISTS (SELECT 1 FROM messages c WHERE c.type = 'consumed' AND c.nonce = m.nonce) AS claimed
    FROM messages m WHERE type = 'imported'
    UNION ALL
    SELECT activity_date, NULL, coalesce(unsigned_amount, 0), NULL FROM effective_receipts WHERE type = 'message_out'
)
SELECT *, sum(deposited - withdrawn) OVER (ORDER BY activity_date) AS net_bridged
FROM (
    SELECT activity_date, count(deposit) AS deposit_count, count(withdrawal) AS withdrawal_count,
        coalesce(sum(deposit), 0)::DECIMAL(38, 0) AS deposited,
        coalesce(sum(withdrawal), 0)::DECIMAL(38, 0) AS withdrawn,
        coalesce(sum(deposit) FILTER (NOT claimed), 0)::DECIMAL(38, 0) AS unclaimed
    FROM flows GROUP BY ALL
)
