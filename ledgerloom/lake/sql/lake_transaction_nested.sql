WITH @include feed,
listed AS (
    SELECT block_height, tx_index, t,
        coalesce([split_part(i.type, '_', 1) FOR i IN t.inputs], []) AS inputTypes,
        coalesce([o.type FOR o IN t.outputs], []) AS outputTypes,
        CASE WHEN len(t.inputs) > 0
            THEN ['0x' || lower(hex(i.contract_id)) FOR i IN t.inputs IF i.type = 'contract'] END AS inputContracts,
        CASE WHEN t.type != 'mint' THEN coalesce([
            '0x' || if(i.type LIKE 'coin%', lower(hex(i.asset_id)), repeat('ba', 32))
            FOR i IN t.inputs IF i.type != 'contract'], []) END AS inputAssetIds,
        ['0x' || lower(hex(w)) FOR w IN t.witnesses] AS witnesses,
        ['0x' || lower(hex(p)) FOR p IN t.proof_set] AS proofSet,
        ['0x' || lower(hex(e.slot_key)) || ':0x' || lower(hex(e.slot_value)) FOR e IN t.storage_slots] AS storageSlots,
        t.policies.tip AS tip, t.policies.witness_limit AS witnessLimit, t.policies.max_fee AS maxFee
    FROM paired
)
SELECT block_height AS blockHeight, tx_index AS txIndex,
    array_to_string(COLUMNS([
        'inputTypes', 'outputTypes', 'inputContracts', 'inputAssetIds', 'witnesses', 'proofSet', 'storageSlots']), ','),
    ((COLUMNS(['tip', 'witnessLimit', 'maxFee'])::HUGEINT + 9223372036854775808)
        % 18446744073709551616 - 9223372036854775808)::BIGINT,
    (t.policies.maturity::HUGEINT % 4294967296)::BIGINT AS policyMaturity, t.upgrade_purpose.type AS purposeType,
    t.upgrade_purpose.witness_index::BIGINT AS purposeWitnessIndex,
    '0x' || lower(hex(t.upgrade_purpose.checksum)) AS purposeChecksum,
    '0x' || lower(hex(t.upgrade_purpose.root)) AS purposeRoot,
    t.tx_pointer.block_height || '-' || t.tx_pointer.tx_index AS txPointer
FROM listed
