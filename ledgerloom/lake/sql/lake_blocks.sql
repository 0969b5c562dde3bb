WITH @include feed
SELECT height, block_seconds AS "time", len(transactions) AS transactionsCount,
    '0x' || lower(hex(header.transactions_root)) AS transactionsRoot,
    '0x' || lower(hex(header.application_hash)) AS applicationHash,
    header.consensus_parameters_version AS consensusParametersVersion, header.da_height AS daHeight,
    '0x' || lower(hex(header.event_inbox_root)) AS eventInboxRoot, '0x' || lower(hex(header.id)) AS id,
    '0x' || lower(hex(header.message_outbox_root)) AS messageOutboxRoot,
    header.message_receipt_count AS messageReceiptCount, '0x' || lower(hex(header.prev_root)) AS prevRoot,
    header.state_transition_bytecode_version AS stateTransitionBytecodeVersion, header.version AS version,
    consensus.type AS consensusType, '0x' || lower(hex(consensus.signature)) AS poaConsensusDataSignature,
    '0x' || lower(hex(producer)) AS producer
FROM feed
