WITH @include balances
SELECT asset_id, (row_number() OVER ranking)::INT AS holder_rank, address, balance,
    count(*) OVER asset AS holder_count, sum(balance) OVER asset AS total_held,
    balance::DOUBLE / total_held::DOUBLE AS share,
    (sum(balance) OVER ranking)::DOUBLE / total_held::DOUBLE AS cumulative_share
FROM balances
WINDOW asset AS (PARTITION BY asset_id), ranking AS (PARTITION BY asset_id ORDER BY balance DESC, address)
QUALIFY holder_rank <= 10
