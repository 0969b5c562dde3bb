WITH @include history,
@include feed,
@include feed_inputs,
@include feed_outputs,
made AS (
    SELECT utxo_id, [block_height, tx_index, output_index] AS place, to_address, asset_id, amount FROM coins
    UNION ALL
    SELECT tx_id || printf('%04x', output_index), [block_height, tx_index, output_index], to_id, asset_id, amount
    FROM feed_outputs WHERE type IN ('coin', 'change', 'variable')
),
claims AS (SELECT type, utxo_id FROM inputs UNION ALL SELECT type, utxo_id FROM feed_inputs),
unspent AS (
    SELECT DISTINCT ON (utxo_id) *
    FROM made ANTI JOIN (FROM claims WHERE type IN ('coin', 'contract')) USING (utxo_id)
    ORDER BY place DESC
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place, utxo_id)::INT AS page_position,
    utxo_id, array_to_string(place, '-') AS "cursor", asset_id,
    (amount::HUGEINT & 18446744073709551615)::DECIMAL(38, 0) AS amount
FROM lookup_requests JOIN unspent ON field_value = to_address
WHERE entity = 'outputs' AND field_name = 'to_address'
    AND (api_role IN ('ADMIN', 'AMM') OR api_role = 'BUILDER' AND place[1] > (SELECT max(height) - 600 FROM feed))
    AND (after_cursor IS NULL OR regexp_full_match(after_cursor, '[0-9]{1,18}(-[0-9]{1,18}){2}')
        AND place > list_transform(string_split(after_cursor, '-'), lambda part: TRY_CAST(part AS BIGINT)))
QUALIFY page_position <= least(coalesce(page_size, 100), 100)
