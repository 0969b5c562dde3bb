"""Explicit schemas for the input tables. Schemas are never inferred from files."""

U64 = "DECIMAL(20,0)"

_UTXO_ID = "STRUCT<tx_id BINARY, output_index INT>"
_TX_POINTER = "STRUCT<block_height BIGINT, tx_index INT>"

_HEADER = """STRUCT<
    id BINARY, application_hash BINARY, event_inbox_root BINARY, message_outbox_root BINARY,
    prev_root BINARY, transactions_root BINARY, consensus_parameters_version BIGINT,
    state_transition_bytecode_version BIGINT, message_receipt_count BIGINT, da_height BIGINT, tai64 BIGINT,
    transactions_count INT, version STRING>"""

_CONSENSUS = """STRUCT<
    type STRING, chain_config_hash BINARY, coins_root BINARY, contracts_root BINARY, messages_root BINARY,
    transactions_root BINARY, signature BINARY>"""

_INPUT = f"""STRUCT<
    type STRING, utxo_id {_UTXO_ID}, tx_pointer {_TX_POINTER}, owner BINARY, asset_id BINARY, amount {U64},
    contract_id BINARY, balance_root BINARY, state_root BINARY, sender BINARY, recipient BINARY,
    nonce BINARY, data BINARY, witness_index INT, predicate BINARY, predicate_data BINARY,
    predicate_gas_used {U64}>"""

_OUTPUT = f"""STRUCT<
    type STRING, to_id BINARY, asset_id BINARY, amount {U64}, input_index INT, balance_root BINARY,
    state_root BINARY, contract_id BINARY>"""

_TRANSACTION = f"""STRUCT<
    type STRING, raw_payload BINARY, inputs ARRAY<{_INPUT}>, outputs ARRAY<{_OUTPUT}>,
    witnesses ARRAY<BINARY>, policies STRUCT<tip {U64}, maturity {U64}, witness_limit {U64}, max_fee {U64}>,
    script BINARY, script_data BINARY, receipts_root BINARY, script_gas_limit {U64}, salt BINARY,
    storage_slots ARRAY<STRUCT<slot_key BINARY, slot_value BINARY>>, bytecode_root BINARY,
    bytecode_witness_index INT, subsection_index INT, subsections_number INT, proof_set ARRAY<BINARY>,
    blob_id BINARY, upgrade_purpose STRUCT<type STRING, witness_index INT, checksum BINARY, root BINARY>,
    mint_amount {U64}, mint_gas_price {U64}, mint_asset_id BINARY, tx_pointer {_TX_POINTER},
    input_contract STRUCT<
        utxo_id {_UTXO_ID}, tx_pointer {_TX_POINTER}, contract_id BINARY, balance_root BINARY,
        state_root BINARY>,
    output_contract STRUCT<input_index INT, balance_root BINARY, state_root BINARY>>"""

_RECEIPT = f"""STRUCT<
    type STRING, id BINARY, to_id BINARY, asset_id BINARY, contract_id BINARY, sub_id BINARY, sender BINARY,
    recipient BINARY, nonce BINARY, digest BINARY, data BINARY, amount {U64}, gas {U64}, param1 {U64},
    param2 {U64}, pc {U64}, instr_start {U64}, val {U64}, ptr {U64}, len {U64}, ra {U64}, rb {U64}, rc {U64},
    rd {U64}, gas_used {U64}, failure_code {U64}, reason INT, instruction BIGINT, result STRING>"""

_EVENT = f"""STRUCT<
    kind STRING, sender BINARY, recipient BINARY, nonce BINARY, data BINARY, amount {U64}, da_height {U64}>"""

BLOCK_FEED = f"""
    height BIGINT, received_at TIMESTAMP, header {_HEADER}, consensus {_CONSENSUS}, producer BINARY,
    transactions ARRAY<{_TRANSACTION}>,
    statuses ARRAY<STRUCT<id BINARY, result STRING, receipts ARRAY<{_RECEIPT}>>>, events ARRAY<{_EVENT}>"""

HISTORY_BLOCKS = """
    block_height BIGINT, block_da_height BIGINT, version STRING, producer_address STRING,
    header_application_hash STRING, header_prev_root STRING, header_transactions_root STRING,
    header_transactions_count INT, header_message_receipt_count INT, consensus_type STRING,
    consensus_signature STRING, block_time TIMESTAMP, created_at TIMESTAMP"""

HISTORY_TRANSACTIONS = """
    tx_id STRING, block_height BIGINT, tx_index INT, type STRING, status STRING, script STRING,
    script_data STRING, script_gas_limit BIGINT, mint_amount BIGINT, mint_asset_id STRING,
    mint_gas_price BIGINT, blob_id STRING, bytecode_root STRING, subsection_index INT,
    subsections_number INT, tip BIGINT, max_fee BIGINT, witnesses_count INT, inputs_count INT,
    outputs_count INT, block_time TIMESTAMP, created_at TIMESTAMP"""

HISTORY_INPUTS = """
    tx_id STRING, input_index INT, block_height BIGINT, tx_index INT, type STRING, utxo_id STRING,
    amount BIGINT, asset_id STRING, owner_id STRING, contract_id STRING, sender_address STRING,
    recipient_address STRING, nonce STRING, witness_index INT, predicate STRING, predicate_gas_used BIGINT,
    block_time TIMESTAMP, created_at TIMESTAMP"""

HISTORY_OUTPUTS = """
    tx_id STRING, output_index INT, block_height BIGINT, tx_index INT, type STRING, amount BIGINT,
    asset_id STRING, to_address STRING, input_index INT, contract_id STRING, state_root STRING,
    block_time TIMESTAMP, created_at TIMESTAMP"""

HISTORY_RECEIPTS = """
    tx_id STRING, receipt_index INT, block_height BIGINT, tx_index INT, type STRING, contract_id STRING,
    from_contract_id STRING, to_contract_id STRING, to_address STRING, amount BIGINT, asset_id STRING,
    gas BIGINT, param1 BIGINT, param2 BIGINT, pc BIGINT, instr_start BIGINT, val BIGINT, ptr BIGINT,
    len BIGINT, digest STRING, data STRING, ra BIGINT, rb BIGINT, rc BIGINT, rd BIGINT, panic_reason INT,
    panic_instruction INT, result STRING, gas_used BIGINT, sender_address STRING, recipient_address STRING,
    nonce STRING, sub_id STRING, block_time TIMESTAMP, created_at TIMESTAMP"""

HISTORY_MESSAGES = """
    block_height BIGINT, message_index INT, type STRING, sender STRING, recipient STRING, nonce STRING,
    amount BIGINT, data STRING, da_height BIGINT, block_time TIMESTAMP, created_at TIMESTAMP"""

STATUS_UPDATES = """
    update_id BIGINT, tx_id STRING, origin STRING, status_text STRING, reason STRING, status_time TIMESTAMP,
    received_at TIMESTAMP"""

LOOKUP_REQUESTS = """
    request_id BIGINT, api_role STRING, entity STRING, field_name STRING, field_value STRING,
    after_cursor STRING, page_size INT, query_string STRING, requested_at TIMESTAMP"""

JSON_RECORDS = "record_id BIGINT, entity STRING, payload STRING, source_file STRING, landed_at TIMESTAMP"

METRIC_SAMPLES = (
    "metric STRING, instance STRING, labels STRING, ts TIMESTAMP, sample_value DOUBLE"
)

LAKE_OBJECTS = (
    "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP, body STRING"
)
