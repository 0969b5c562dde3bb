WITH @include feed_transactions
SELECT block_height AS blockHeight, tx_index AS txIndex, block_seconds AS blockTime,
    '0x' || lower(hex(header.id)) AS blockId, header.version AS blockVersion, producer AS blockProducer, status,
    tx_id AS id, type, bytecode_root AS bytecodeRoot, bytecode_witness_index::BIGINT AS bytecodeWitnessIndex,
    blob_id AS blobId, maturity, mint_amount AS mintAmount, mint_asset_id AS mintAssetId,
    mint_gas_price AS mintGasPrice, receipts_root AS receiptsRoot, salt, script_gas_limit AS scriptGasLimit,
    subsection_index::BIGINT AS subsectionIndex, subsections_number::BIGINT AS subsectionsNumber,
    raw_payload AS rawPayload, script, script_data AS scriptData, script_length AS scriptLength,
    script_data_length AS scriptDataLength, storage_slots_count AS storageSlotsCount,
    proof_set_count AS proofSetCount, witnesses_count AS witnessesCount, inputs_count AS inputsCount,
    outputs_count AS outputsCount, type = 'create' AS isCreate, type = 'mint' AS isMint, type = 'script' AS isScript,
    type = 'upgrade' AS isUpgrade, type = 'upload' AS isUpload, type = 'blob' AS isBlob
FROM feed_transactions
