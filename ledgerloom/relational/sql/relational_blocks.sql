WITH @include feed
SELECT height AS block_height, header.da_height AS block_da_height, header.version AS version,
    '0x' || lower(hex(producer)) AS producer_address,
    '0x' || lower(hex(header.application_hash)) AS header_application_hash,
    '0x' || lower(hex(header.event_inbox_root)) AS header_event_inbox_root,
    '0x' || lower(hex(header.message_outbox_root)) AS header_message_outbox_root,
    '0x' || lower(hex(header.prev_root)) AS header_prev_root,
    '0x' || lower(hex(header.transactions_root)) AS header_transactions_root,
    header.consensus_parameters_version AS header_consensus_parameters_version,
    header.state_transition_bytecode_version AS header_state_transition_bytecode_version,
    header.message_receipt_count AS header_message_receipt_count,
    header.transactions_count AS header_transactions_count,
    if(consensus.type = 'Genesis', 'genesis', 'poa_consensus') AS consensus_type,
    '0x' || lower(hex(consensus.chain_config_hash)) AS consensus_chain_config_hash,
    '0x' || lower(hex(consensus.coins_root)) AS consensus_coins_root,
    '0x' || lower(hex(consensus.contracts_root)) AS consensus_contracts_root,
    '0x' || lower(hex(consensus.messages_root)) AS consensus_messages_root,
    '0x' || lower(hex(consensus.transactions_root)) AS consensus_transactions_root,
    '0x' || lower(hex(consensus.signature)) AS consensus_signature,
    to_timestamp(block_seconds) AS block_time, received_at AS created_at,
    epoch_us(received_at) // 1000 - block_seconds * 1000 AS block_propagation_ms
FROM feed
