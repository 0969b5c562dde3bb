WITH @include history
SELECT tx_id AS transactionId, receipt_index AS receiptIndex, block_height AS blockHeight,
    epoch_us(b.block_time) // 1000000 AS blockTime, upper(version) AS blockVersion,
    '0x' || lower(nullif(regexp_extract(producer_address, id_pattern, 1), '')) AS blockProducer, type AS receiptType,
    '0x' || lower(nullif(regexp_extract(coalesce(contract_id, from_contract_id), id_pattern, 1), '')) AS contractId,
    amount, '0x' || lower(nullif(regexp_extract(asset_id, id_pattern, 1), '')) AS assetId,
    CASE result WHEN 'success' THEN 0 WHEN 'revert' THEN 1 WHEN 'panic' THEN 2
        ELSE (TRY_CAST(regexp_extract(result, '^generic_failure\((\d+)\)$', 1) AS UBIGINT)::HUGEINT
            + 9223372036854775808) % 18446744073709551616 - 9223372036854775808
    END::BIGINT AS result,
    gas_used AS gasUsed
FROM receipts JOIN blocks b USING (block_height), (SELECT '^(?:0x)?([0-9a-fA-F]{64})$' AS id_pattern)
WHERE tx_id IN (SELECT tx_id FROM transactions)
