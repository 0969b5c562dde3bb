WITH @include feed,
entries AS (
    SELECT 'transaction_witnesses' AS table_name, block_height, tx_index, tx_id, block_time,
        unnest(range(len(t.witnesses))) AS entry_index, unnest(t.witnesses) AS entry, NULL::BLOB AS slot_value
    FROM paired
    UNION ALL
    SELECT 'transaction_proof_set', block_height, tx_index, tx_id, block_time,
        unnest(range(len(t.proof_set))), unnest(t.proof_set), NULL
    FROM paired
    UNION ALL
    SELECT 'transaction_storage_slots', block_height, tx_index, tx_id, block_time,
        unnest(range(len(t.storage_slots))), unnest(t.storage_slots).slot_key, unnest(t.storage_slots).slot_value
    FROM paired
)
SELECT table_name, block_height, tx_index, entry_index::INT AS entry_index, tx_id,
    '0x' || lower(hex(entry)) AS entry_data, '0x' || lower(hex(slot_value)) AS slot_value,
    if(table_name = 'transaction_witnesses', octet_length(entry), NULL)::INT AS witness_data_length, block_time
FROM entries
