WITH @include feed,
columns (table_name, names) AS (
    VALUES
        ('blocks', [
            'id', 'producer', 'applicationHash', 'prevRoot', 'transactionsRoot', 'eventInboxRoot',
            'messageOutboxRoot', 'poaConsensusDataSignature']),
        ('transactions', ['id', 'bytecodeRoot', 'blobId', 'mintAssetId', 'receiptsRoot', 'salt']),
        ('receipts', ['assetId', 'contractId', 'digest', 'nonce', 'recipient', 'sender', 'subId', 'to'])
),
stored (table_name, height, contents) AS (
    SELECT 'blocks', height, [
        header.id, producer, header.application_hash, header.prev_root, header.transactions_root,
        header.event_inbox_root, header.message_outbox_root, consensus.signature]
    FROM feed
    UNION ALL
    SELECT 'transactions', block_height, [s.id, t.bytecode_root, t.blob_id, t.mint_asset_id, t.receipts_root, t.salt]
    FROM paired
    UNION ALL
    SELECT 'receipts', block_height, [
        r.asset_id, coalesce(r.id, r.contract_id), r.digest, r.nonce, r.recipient, r.sender, r.sub_id,
        if(r.type = 'transfer_out', NULL, r.to_id)]
    FROM (SELECT block_height, unnest(s.receipts) AS r FROM paired)
),
measured AS (
    SELECT table_name, height, unnest(names) AS column_name, octet_length(unnest(contents)) AS size
    FROM columns LEFT JOIN stored USING (table_name)
)
SELECT table_name, column_name, count(size) AS checked_rows, count(*) FILTER (wrong) AS wrong_rows,
    min(height) FILTER (wrong) AS first_height
FROM (SELECT *, size != if(column_name LIKE '%Signature', 64, 32) AS wrong FROM measured)
GROUP BY ALL
