WITH @include feed,
@include feed_receipts
SELECT block_height AS blockHeight, tx_index AS txIndex, receipt_index AS receiptIndex, block_seconds AS blockTime,
    version AS blockVersion, producer AS blockProducer, tx_id AS transactionId, type AS receiptType, amount,
    asset_id AS assetId, if(type IN ('mint', 'burn'), contract_id, id) AS contractId, data, digest, gas,
    gas_used AS gasUsed, id, instr_start AS instrStart, len, nonce, param1, param2, ptr, ra, rb, rc, rd,
    reason AS reasonReason, instruction AS reasonInstruction, recipient,
    CASE result WHEN 'Success' THEN 0 WHEN 'Revert' THEN 1 WHEN 'Panic' THEN 2 ELSE failure_code END AS result,
    sender, sub_id AS subId, if(type IN ('call', 'transfer'), to_id, NULL) AS toContract,
    if(type = 'transfer_out', to_id, NULL) AS toAddress, val
FROM feed_receipts
