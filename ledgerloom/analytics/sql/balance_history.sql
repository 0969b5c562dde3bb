WITH @include history,
owned AS (SELECT * FROM coins WHERE to_address IS NOT NULL AND asset_id IS NOT NULL AND amount IS NOT NULL),
movements AS (
    SELECT to_address AS address, asset_id, activity_date, unsigned_amount AS gained, 0 AS lost FROM owned
    UNION ALL
    SELECT to_address, asset_id, spent_on, 0, unsigned_amount
    FROM owned JOIN (SELECT utxo_id, min(activity_date) AS spent_on FROM spends GROUP BY ALL) USING (utxo_id)
)
SELECT address, asset_id, activity_date, sum(gained)::DECIMAL(38, 0) AS received, sum(lost)::DECIMAL(38, 0) AS spent,
    (sum(sum(gained - lost)) OVER (PARTITION BY address, asset_id ORDER BY activity_date))::DECIMAL(38, 0)
        AS closing_balance
FROM movements GROUP BY address, asset_id, activity_date
