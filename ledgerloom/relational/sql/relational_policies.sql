WITH @include feed
SELECT block_height, tx_index, tx_id,
    ((COLUMNS(['tip', 'maturity', 'witness_limit', 'max_fee'])::HUGEINT + 9223372036854775808)
        % 18446744073709551616 - 9223372036854775808)::BIGINT,
    block_time
FROM (
    SELECT *, t.policies.tip AS tip, t.policies.maturity::HUGEINT % 4294967296 AS maturity,
        t.policies.witness_limit AS witness_limit, t.policies.max_fee AS max_fee
    FROM paired WHERE t.type != 'mint'
)
